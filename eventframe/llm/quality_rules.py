"""Quality rules over a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger keeps what was measured
and a bitmask of the rules that failed.  A policy is a versioned bitmask: a
document stands if it fails none of the policy's rules.  Changing the policy,
or asking what one rule alone would cost, reads the ledger, not the texts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventframe.llm.corpus import read_table
from eventframe.llm.words import gram_hashes, text_slices, word_hashes

WINDOW = 8  # words in a window that counts as repeated
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Bytes that are no code point of a word: white space and UTF-8 continuation bytes.
_NOT_COUNTED = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])
_SYMBOLS = b"#*$%&|<>"

# Each rule fails a document when its condition on the measurements holds.  A rule keeps its bit for good.
RULES = {
    "too_short": (0, lambda m: m["n_words"] < 20),
    "repeats_itself": (1, lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    "many_symbols": (2, lambda m: 2 * m["n_symbols"] > m["n_words"]),
    "long_words": (3, lambda m: m["word_chars"] > 25 * m["n_words"]),
    "repeated_lines": (4, lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    "short_words": (5, lambda m: m["word_chars"] < 2 * m["n_words"]),
}
BASE = ["too_short", "repeats_itself"]
POLICIES = {1: BASE, 2: [*BASE, "many_symbols", "long_words", "repeated_lines", "short_words"]}


def policy_mask(rules: list[str]) -> int:
    """The bits of ``rules``."""
    return sum(1 << RULES[rule][0] for rule in rules)


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice in the text."""
    grams = gram_hashes(words, window)
    if len(grams) < 2:
        return 0
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(grams, twice))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def _measure(texts: pa.Array) -> pa.Array:
    parts = [np.zeros((6, 0), dtype=np.int64)]
    for first, last, data, offsets in text_slices(texts):
        words, at = word_hashes(data, offsets)
        whole = data.tobytes()
        found = np.zeros((6, last - first), dtype=np.int64)
        for i in range(last - first):
            text = whole[offsets[i] : offsets[i + 1]]
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            found[:, i] = (
                at[i + 1] - at[i],
                len(text.translate(None, _NOT_COUNTED)),
                len(text) - len(text.translate(None, _SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_words(words[at[i] : at[i + 1]]),
                len(lines),
            )
        parts.append(found)
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], names=[*MEASURES, "n_lines"])


def measured(text: str | Column) -> Column:
    """A struct of each text's measurements and its number of lines with a word.  A null text is an empty one."""
    fields = ",".join(f"{name}:long" for name in [*MEASURES, "n_lines"])
    return F.arrow_udf(_measure, f"struct<{fields}>")(text)


def failed_rules(measurements: Column) -> Column:
    """The bitmask of the rules that fail on these measurements."""
    bits = [F.when(fails(measurements), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, fails in RULES.values()]
    return reduce(Column.bitwiseOR, bits)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and failed rules of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the columns of :data:`MEASURES`, ``n_lines`` (lines with
    a word) and ``failed``, a bitmask of :data:`RULES`.  A null text is an empty
    one.  Null and repeated ids are carried along, a row for each row.
    """
    rows = docs.select("doc_id", measured("text").alias("measured"))
    return rows.select("doc_id", "measured.*", failed_rules(F.col("measured")).alias("failed"))


def stands(failed: Column, rules: list[str]) -> Column:
    """Whether a document with this bitmask fails none of ``rules``."""
    return failed.bitwiseAND(F.lit(policy_mask(rules))) == 0


def ablations(ledger: DataFrame, rules: list[str]) -> DataFrame:
    """What each rule of a policy does: documents it rejects, and those that only it rejects."""
    mask = policy_mask(rules)
    hit = F.col("failed").bitwiseAND(F.lit(mask))
    counts = ledger.groupBy(hit.alias("hit")).agg(F.count("*").alias("n"))  # a row for each combination of bits
    own = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << RULES[r][0]).alias("bit")) for r in rules))
    return (
        counts.withColumn("own", F.explode(own))
        .groupBy("own.rule")
        .agg(
            F.sum(F.expr("if(hit & own.bit <> 0, n, 0)")).alias("rejected"),
            F.sum(F.expr("if(hit = own.bit, n, 0)")).alias("rejected_alone"),
        )
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of all documents, and whether they pass the base rules and the newest policy."""
    return rule_ledger(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *MEASURES,
        (~stands(F.col("failed"), BASE)).alias("base_failed"),
        stands(F.col("failed"), POLICIES[max(POLICIES)]).alias("kept"),
        "failed",
    )
