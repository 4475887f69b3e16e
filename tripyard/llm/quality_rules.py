"""Quality rules learned from labelled documents, as an ordered list of Spark conditions.

Each document gets counts such as words, symbols and repeated lines.  From a
bounded sample of labelled documents, sequential covering learns rules for poor
text: a rule grows one threshold at a time by information gain, is pruned on
rows it has not seen, and is kept if it stays precise there; the rows it covers
are set aside and the next rule is learned.  The list becomes one conditional
expression over the counts, which anyone can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import encoded, in_small_batches, labelled_sample

SAMPLE_ROWS = 20_000

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_bytes",
    "n_upper",
    "n_marks",
    "n_distinct",
)

#: Rates the rules may test, in SQL over the counts; every rate is 0 for a text without words.
#: Distinct words go by the root of all words, as their plain share falls with a text's length.
RATES = {
    "words": "n_words",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines",
    "capitals_share": "n_upper / greatest(n_bytes, 1)",
    "exclamations_per_word": "n_marks / greatest(n_words, 1)",
    "distinct_words_by_root": "n_distinct / sqrt(greatest(n_words, 1))",
}


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text; all 0 for null and empty texts."""
    data = encoded(text)
    words = data.split()
    n = len(words)
    if not n:
        return (0, 0, _among(data, b"#*$%&|<>"), 0, 0, len(data), 0, 0, 0)
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, n)
    word_chars = len(text) - _among(data, b" \t\n\v\f\r")
    return (
        n,
        word_chars,
        _among(data, b"#*$%&|<>"),
        _repeated_lines(data),
        _words_in_repeated_windows(ids),
        len(data),
        _among(data, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        data.count(b"!"),
        len(first),
    )


def _among(data: bytes, characters: bytes) -> int:
    return len(data) - len(data.translate(None, characters))


def _repeated_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _words_in_repeated_windows(ids: np.ndarray, width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    n = len(ids)
    if n <= width:
        return 0
    codes = ids[: n - width + 1]
    for k in range(1, width):
        if n > 2_000_000 and k > 1:  # keeps the next product within 64 bits
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * n + ids[k : n - width + 1 + k]
    _, places, times = np.unique(codes, return_inverse=True, return_counts=True)
    repeated = times[places] > 1
    covered = np.zeros(n, bool)
    for k in range(width):
        covered[k : n - width + 1 + k] |= repeated
    return int(covered.sum())


def counted(text: str) -> Column:
    """A struct of ``COUNTS`` for each value of a text column."""

    def frame(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS), dtype="int64")

    return F.pandas_udf(frame, ", ".join(f"{name} long" for name in COUNTS))(text)


@dataclass(frozen=True)
class Condition:
    """A threshold on one rate: at most or more than a value."""

    rate: str
    above: bool
    value: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.rate] > self.value if self.above else table[self.rate] <= self.value

    def sql(self) -> str:
        return f"({RATES[self.rate]}) {'>' if self.above else '<='} {self.value!r}D"


Rule = tuple[Condition, ...]

#: Texts that fail whatever the learned rules say.
BASE_FAILURE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def _covered(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    inside = np.ones(n, bool)
    for condition in rule:
        inside &= condition.holds(table)
    return inside


def _grow(table: dict[str, np.ndarray], poor: np.ndarray, most: int, barred: set[str]) -> Rule:
    """A rule that gains information with each condition, and doesn't start with a barred rate."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < most and poor[inside].sum() < inside.sum():
        p0, n0 = poor[inside].sum(), inside.sum()
        best, best_gain = None, 1e-9
        for rate, values in table.items():
            if not rule and rate in barred:
                continue
            for value in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 50))):
                for above in (False, True):
                    now = inside & (values > value if above else values <= value)
                    p, n = poor[now].sum(), now.sum()
                    if p and (gain := p * (np.log2(p / n) - np.log2(p0 / n0))) > best_gain:
                        best, best_gain = Condition(rate, above, float(value)), gain
        if best is None:
            break
        values = table[best.rate][inside]
        between = (values[values <= best.value].max() + values[values > best.value].min()) / 2
        best = Condition(best.rate, best.above, float(between))
        rule += (best,)
        inside &= best.holds(table)
    return rule


def _worth(rule: Rule, table: dict[str, np.ndarray], poor: np.ndarray) -> tuple[float, float]:
    """Share of poor rows among those covered (with one good row added), and the poor rows covered."""
    inside = _covered(rule, table, len(poor))
    return poor[inside].sum() / (inside.sum() + 1), poor[inside].sum()


def learn_rules(
    rates: pd.DataFrame, poor: np.ndarray, precision: float = 0.9, most_rules: int = 12, most_conditions: int = 4
) -> list[Rule]:
    """Rules for poor rows, in order; none if there are no poor rows or no rule is precise enough."""
    poor = np.asarray(poor, bool)
    table = {name: rates[name].to_numpy(float) for name in RATES}
    left = np.ones(len(poor), bool)
    growing = np.arange(len(poor)) % 3 > 0
    rules: list[Rule] = []
    barred: set[str] = set()
    while len(rules) < most_rules and poor[left & growing].sum() and poor[left & ~growing].sum():
        grow, prune = left & growing, left & ~growing
        rule = _grow({k: v[grow] for k, v in table.items()}, poor[grow], most_conditions, barred)
        unseen = {k: v[prune] for k, v in table.items()}
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _worth(r, unseen, poor[prune]))
        share, found = _worth(rule, unseen, poor[prune])
        if not found or share * (1 + 1 / found) < precision:
            barred.add(rule[0].rate)
            continue
        rules.append(rule)
        left &= ~_covered(rule, table, len(poor))
    return rules


def rules_column(rules: list[Rule]) -> Column:
    """The decision list as one expression over the counts: the number of the first rule that holds, or null."""
    verdict = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        verdict = F.when(F.expr(" and ".join(c.sql() for c in rule)), F.lit(k)).otherwise(verdict)
    return verdict


def learn_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules learned from at most ``sample_rows`` labelled documents, where ``labels.quality`` 0 marks poor text.

    Documents that fail the fixed rules teach nothing and are left out.
    """
    sample = labelled_sample(in_small_batches(docs), labels, "quality", sample_rows)
    rates = (
        sample.select("quality", counted("text").alias("c"))
        .select("quality", "c.*")
        .where(f"not ({BASE_FAILURE})")
        .select("quality", *(F.expr(sql).cast("double").alias(name) for name, sql in RATES.items()))
    )
    table = rates.toPandas().sort_values(["quality", *RATES], ignore_index=True)
    return learn_rules(table, (table["quality"] == 0).to_numpy())


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with ``COUNTS``, ``base_failed``, ``failed_rule`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and texts that mostly
    repeat themselves.  ``failed_rule`` is the number of the first learned rule
    that holds, or null.  A document is kept if neither applies.  Null and
    empty texts have no words and are not kept.  Columns that already have
    these names are replaced.
    """
    names = [*COUNTS, "base_failed", "failed_rule", "kept"]
    return (
        in_small_batches(docs)
        .drop(*names)
        .withColumn("_counts", counted("text"))
        .select("*", "_counts.*")
        .drop("_counts")
        .withColumn("base_failed", F.expr(BASE_FAILURE))
        .withColumn("failed_rule", rules_column(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their columns as they are."""
    judged = judge_quality(docs.select("text", F.struct("*").alias("_row")), rules)
    return judged.where("kept").select("_row.*")
