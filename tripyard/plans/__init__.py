"""Composite jobs: landing, yearly cleaning, month reruns, table loads and the end-to-end report."""
