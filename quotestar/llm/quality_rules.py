"""Quality rules as a short-circuit cascade.

A document must pass every rule, so the order of the rules decides only the cost. On a sample, each
rule's time and share of rejected documents are measured; the rules then run by rejections per
second, and a document is done at its first failure.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestar.llm import common
from quotestar.llm.words import WORD

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5
#: Documents, at most about so many, on which costs and selectivities are measured.
SAMPLE = 2000


def rules() -> dict[str, Column]:
    """What a text must satisfy, by the name of the rule; texts are not null here."""
    lines = F.split("text", "\n")
    return {
        "few symbols": F.regexp_count("text", F.lit(SYMBOL)) * 20 <= F.length("text"),
        "not shouting": F.regexp_count("text", F.lit(r"\p{Lu}")) * 2 <= F.length("text"),
        "mostly letters": F.regexp_count("text", F.lit(r"[\p{L}\p{M}]+")) * 5 >= F.regexp_count("text", F.lit(WORD)) * 4,
        "breaks between words": ~F.col("text").rlike(r"[^\x20\x09-\x0D]{2000}"),
        "varied lines": F.size(F.array_distinct(lines)) * 10 >= F.size(lines) * 3,
    }


def order_rules(documents: DataFrame, rules: dict[str, Column], sample: int = SAMPLE) -> list[str]:
    """Names of the rules, most rejections per second first, as measured on a sample."""
    count = documents.count()
    share = min(1.0, sample / max(count, 1))
    drawn = common.cut(documents.where("text is not null and " + f"pmod(xxhash64(doc_id), 1000000) < {int(share * 1_000_000)}").select("text"))
    gain = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = drawn.where(~rule).count()
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -gain[name])


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """Whether a text passes all rules; the first failure ends the work on it."""
    verdict = F.when(F.col("text").isNull(), False)
    for name in order:
        verdict = verdict.when(~rules[name], False)
    return verdict.otherwise(True)


def measure(documents: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Null and empty texts have zero of everything. ``n_dup_lines`` counts lines with a word that equal
    an earlier line; ``n_repeat_words`` counts words that lie in a five-word window found twice or
    more in the text. Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = (documents.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
             .withColumn("_lines", lines)
             .withColumn("n_words", F.size("_words").cast("long"))
             .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
             .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOL)).cast("long"))
             .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
             .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w))))
    windows = F.transform(F.sequence(F.lit(0), F.size("_hashes") - WINDOW), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))
    found = found.withColumn("_windows", F.when(F.size("_hashes") >= WINDOW, windows).otherwise(F.array()))
    # Only texts with a repeated window need their windows sorted.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ranked = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    found = found.withColumn("_ranked", F.when(repeats, ranked))
    twice = F.filter("_ranked", lambda x, k: (x["w"] == F.get("_ranked", k - 1)["w"]) | (x["w"] == F.get("_ranked", k + 1)["w"]))
    found = found.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(F.transform("_starts", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - i, F.lit(WINDOW)))), F.lit(0), lambda a, n: a + n)
    found = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return found.drop("_words", "_lines", "_hashes", "_windows", "_ranked", "_starts")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document is made of, and whether it passes the limits and the cascade."""
    documents = common.read_documents(spark, tables_dir).select("doc_id", "text")
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    kept = F.when(F.col("base_failed"), False).otherwise(passes(rules(), order_rules(documents, rules())))
    return (measure(documents).withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept")))
