"""Text operators for preparing training corpora: filtering, near-copies, mixing, sharding and scoring."""
