"""Token counts by a two-tier lookup, without moving words between machines.

The lengths of the most frequent words are looked up in a small table
sent to every worker. Other words are encoded once per worker and kept in
its cache. Only summaries of word frequencies are shuffled, one per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.byte_level import worker_cache
from terrace.llm.tables import read, tokenizer_file

#: Words in the table sent to every worker: about a megabyte.
FREQUENT_WORDS = 16_384
#: Words a frequency summary tracks, and summaries merged before the last merge.
_TRACKED_WORDS, _MERGES = 32_768, 64


def frequent_words(docs: DataFrame, text: Column) -> list[str]:
    """The most frequent words over all texts, from mergeable summaries of bounded size."""
    words = docs.select(F.explode(F.split(F.replace(text, F.lit("\n"), F.lit(" \n")), " ")).alias("word"))
    tracked = F.expr(f"approx_top_k_accumulate(word, {_TRACKED_WORDS})")
    merged = F.expr(f"approx_top_k_combine(summary, {_TRACKED_WORDS})")
    top = F.expr(f"approx_top_k_estimate(summary, {FREQUENT_WORDS})")
    partial = words.groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGES)).alias("part")).agg(tracked.alias("summary"))
    merging = partial.groupBy(F.lit("all")).agg(merged.alias("summary"))  # with a key, empty partitions add no summary
    return [row.word for row in merging.select(F.inline(top).alias("word", "n")).collect()]


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; null text has none.

    A column of the count's name is replaced; all others stay as they are.
    """
    lengths = worker_cache(tokenizer, len).learnt(frequent_words(docs, F.col(text_col)))
    table = docs.sparkSession.sparkContext.broadcast(lengths)

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = worker_cache(tokenizer, len)
        words.keep(table.value)
        for texts in batches:
            yield pa.array([sum(words.values(text or "")) - words.line_break for text in texts.to_pylist()], pa.int64())

    return docs.withColumn(count_col, F.arrow_udf(counts, "long")(F.col(text_col)))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context of ``limit`` tokens."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
