"""Quality rules whose cutoffs adapt to each language and source.

What is unusual for prose may be normal for recipes or code, so no fixed
cutoff is set on how many symbols, repeated lines or repeated words a text
may have, or on how long its words are. Each language and source has
quantile sketches of these measures; a text is dropped if it lies far
outside the middle half of its own group. Sketches merge into those of the
whole language, which weigh more the fewer texts the source has.
Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm.tables import read, stored

_WINDOW = 8
#: Measures with the least spread assumed for the middle half of a group. Most texts repeat no words,
#: so for these it is the upper quartile among the texts of the language that do.
MEASURES = {"symbol_share": 0.02, "dup_line_share": 0.1, "repeat_share": None, "word_length": 0.5}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times within an expression."""
    return F.transform(F.array(value), use)[0]


def _covered(windows: Column) -> Column:
    """Number of words in windows whose hash occurs at least twice."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _let(placed, lambda s: F.filter(s, lambda e, k: (e.h == F.get(s, k - 1).h) | (e.h == F.get(s, k + 1).h)))
    begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    joined = F.aggregate(
        F.sort_array(F.transform(twice, lambda e: e.i)),
        begin,
        lambda seen, i: F.struct((seen.words + i + _WINDOW - F.greatest(i, seen.end)).alias("words"), (i + _WINDOW).alias("end")),
    )
    return joined.words


def _repeated_words(words: Column) -> Column:
    """Words in 8-word windows found twice or more; windows are compared by 64-bit hash."""
    last = F.size(words) - _WINDOW + 1
    windows = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, _WINDOW)))
    repeated = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))
    return F.when(last > 1, repeated).otherwise(0)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with counts taken from their whole texts; null text has no words.

    Words end at ASCII white space. Columns named like a count are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = F.split(F.regexp_replace(text, "[\\x09-\\x0D]", " "), " ")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counts = _let(
        parts,
        lambda p: _let(
            F.array_remove(p, ""),
            lambda words: F.struct(
                F.size(words).cast("long").alias("n_words"),
                (F.length(text) - F.size(p) + 1).cast("long").alias("word_chars"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
            ),
        ),
    )
    lined = _let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    made = docs.withColumns({"_counts": counts, "_lines": lined, "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")})
    named = {x: F.col(f"_counts.{x}") for x in ("n_words", "word_chars", "n_repeat_words")}
    return made.withColumns(named | {"n_dup_lines": F.col("_lines.dup"), "n_lines": F.col("_lines.n").cast("long")}).drop("_counts", "_lines")


def fences(measures: DataFrame, reach: float, prior_docs: int) -> DataFrame:
    """Lower and upper bound of each measure, per language and source.

    Bounds lie ``reach`` times the spread of the middle half beyond it. The
    quartiles are means of the source's own and the language's, which counts
    as ``prior_docs`` texts, so bounds follow a growing source without a jump.
    """
    sketch = [F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES]
    merge = [F.expr(f"kll_merge_agg_double({m})").alias(m) for m in MEASURES]
    repeating = F.expr("kll_sketch_agg_double(nullif(repeat_share, 0D))").alias("repeating")
    own = stored(measures.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch, repeating), "quality-sketches")
    by_lang = own.groupBy("lang").agg(*merge, F.expr("kll_merge_agg_double(repeating)").alias("repeating"))
    both = own.alias("s").join(by_lang.alias("l"), F.expr("s.lang <=> l.lang"))
    picked = both.select("s.lang", "s.source", "s.n", *[F.col(f"{side}.{m}").alias(f"{side}_{m}") for side in "sl" for m in MEASURES], "l.repeating")
    usual = F.when(F.expr("kll_sketch_get_n_double(repeating)") > 0, F.expr("kll_sketch_get_quantile_double(repeating, 0.75D)")).otherwise(0.0)
    bounds = []
    for m, least in MEASURES.items():
        low, high = (
            F.expr(f"(n * kll_sketch_get_quantile_double(s_{m}, {q}D) + {prior_docs} * kll_sketch_get_quantile_double(l_{m}, {q}D)) / (n + {prior_docs})")
            for q in (0.25, 0.75)
        )
        spread = F.greatest(high - low, usual if least is None else F.lit(least))
        bounds += [(low - reach * spread).alias(f"{m}_from"), (high + reach * spread).alias(f"{m}_to")]
    return picked.select("lang", "source", *bounds)


def judge(docs: DataFrame, reach: float = 3.0, prior_docs: int = 100) -> DataFrame:
    """Decide which documents to keep.

    Texts of under 20 words, or with over 30 % of their words in repeated
    passages, always fail. The others are kept within the bounds of their
    language and source; null is a language and a source like any other.
    Returns doc_id, the counts, base_failed and kept, one row per row.
    """
    counted = measured(docs.select("doc_id", "lang", "source", "text")).drop("text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    shares = {
        "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }
    rows = stored(counted.withColumns(shares | {"base_failed": failed}), "quality-measures")
    bounds = fences(rows.where("not base_failed"), reach, prior_docs)
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.col(m).between(F.col(f"{m}_from"), F.col(f"{m}_to"))
    joined = rows.alias("d").join(bounds.alias("b"), F.expr("d.lang <=> b.lang and d.source <=> b.source"), "left")
    kept = ~F.col("base_failed") & F.coalesce(within, F.lit(False))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge(read(spark, base_dir, "documents"))
