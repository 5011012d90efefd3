"""Quality rules by robust multivariate outliers, all in DataFrame functions.

Each document has a vector of text statistics.  For every language and
source the minimum-covariance-determinant method estimates the vectors'
centre and covariance from the most concentrated three quarters of the
documents; those far from the centre by Mahalanobis distance are rejected.
A source with few documents in a language is judged by the whole language's
estimate, and a language with few documents by that of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidstats.llm._components import stored

#: Transformed statistics and the least standard deviation each is taken to have, as many texts have none of a defect.
FEATURES = {
    "ln(word_chars / n_words)": 0.12,
    "ln(1 + 20 * n_symbols / word_chars)": 0.2,
    "n_dup_lines / n_lines": 0.1,
    "n_repeat_words / n_words": 0.1,
}
SIZE = len(FEATURES)
#: Share of documents that the estimate is made of, and concentration steps.
SHARE, STEPS = 0.75, 4
#: Squared distance beyond which a document is rejected: one in a thousand of normally distributed vectors lies there (chi-square, four degrees of freedom).
LIMIT = 18.47
#: Documents that an estimate must be made of to judge its group by it.
LEAST = 30

_WORDS = r"array_remove(split(coalesce({text}, ''), '[\\x20\\x09-\\x0D]+'), '')"
_LINES = r"filter(split(coalesce({text}, ''), '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"
_WINDOWS = "if(size(words) < 8, array(), transform(sequence(1, size(words) - 7), i -> xxhash64(slice(words, i, 8))))"
# Windows sorted by hash put equal ones side by side; their places then tell how many words they cover.
_REPEATED = """if(size(array_distinct(windows)) = size(windows), 0L, transform(array(array_sort(transform(windows, (h, i) -> struct(h, i)))),
    s -> aggregate(transform(array(array_sort(transform(
        filter(s, (x, k) -> coalesce(get(s, k - 1).h = x.h, false) or coalesce(get(s, k + 1).h = x.h, false)), x -> x.i))),
        p -> aggregate(transform(p, (at, k) -> least(8, coalesce(get(p, k + 1) - at, 8))), 0L, (a, b) -> a + b)), 0L, (a, b) -> a + b))[0])"""


def text_statistics(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics of each whole text; null has no words.

    Words are split at ASCII white space.  Counts characters in words,
    symbols, lines equal to an earlier line, and words in runs of eight that
    the text has more than once.
    """
    parts = df.select(key, "lang", "source", F.expr(_WORDS.format(text=text)).alias("words"), F.expr(_LINES.format(text=text)).alias("lines"),
                      F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"))
    parts = parts.withColumn("windows", F.expr(_WINDOWS))
    return parts.select(key, "lang", "source", F.size("words").cast("long").alias("n_words"),
                        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                        F.expr(_REPEATED).alias("n_repeat_words"))


def _distance() -> str:
    """Squared Mahalanobis distance of x0.. from the mean m0.. with the Cholesky factor l00.., by forward substitution."""
    solved: list[str] = []
    for i in range(SIZE):
        known = "".join(f" - l{i}{j} * {solved[j]}" for j in range(i))
        solved.append(f"((x{i} - m{i}{known}) / l{i}{i})")
    return " + ".join(f"{y} * {y}" for y in solved)


def _with_factor(groups: DataFrame) -> DataFrame:
    """Replace the covariances c00.. by their Cholesky factor l00.. ."""
    for i in range(SIZE):
        for j in range(i + 1):
            known = "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))
            value = f"sqrt(greatest(c{i}{i}{known}, 1e-6))" if i == j else f"(c{i}{j}{known}) / l{j}{j}"
            groups = groups.withColumn(f"l{i}{j}", F.expr(value))
    return groups.drop(*(f"c{i}{j}" for i in range(SIZE) for j in range(i + 1)))


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of x0.. for each group, by concentration steps.

    A step keeps each group's documents that are nearest under the last
    estimate and estimates anew from them, which never increases the
    determinant.  The first estimate is the medians with the least deviations.
    """
    floors = [floor**2 for floor in FEATURES.values()]
    start = vectors.groupBy("group").agg(*(F.percentile_approx(f"x{i}", 0.5).alias(f"m{i}") for i in range(SIZE)))
    start = start.withColumns({f"c{i}{j}": F.lit(floors[i] if i == j else 0.0) for i in range(SIZE) for j in range(i + 1)})
    found = stored(_with_factor(start), "outliers")
    for _ in range(STEPS):
        measured = vectors.join(found, "group").select("group", *(f"x{i}" for i in range(SIZE)), F.expr(_distance()).alias("distance"))
        # Stored, the small tables of groups have a known size: they are broadcast and no large group goes to one task.
        limits = stored(measured.groupBy("group").agg(F.percentile_approx("distance", SHARE).alias("limit")), "outliers")
        near = measured.join(limits, "group").where("distance <= limit")
        moments = near.groupBy("group").agg(F.count("*").alias("n"), *(F.avg(f"x{i}").alias(f"m{i}") for i in range(SIZE)),
                                            *((F.covar_pop(f"x{i}", f"x{j}") + (floors[i] if i == j else 0.0)).alias(f"c{i}{j}")
                                              for i in range(SIZE) for j in range(i + 1)))
        found = stored(_with_factor(moments), "outliers")
    return found


def _levels(lang: str, source: str) -> Column:
    """The groups of a document from the narrowest to the widest."""
    return F.expr(f"array(struct(0 as level, {lang} as lang, {source} as source), "
                  f"struct(1 as level, {lang} as lang, cast(null as string) as source), "
                  "struct(2 as level, cast(null as string) as lang, cast(null as string) as source))")


def judging_estimates(vectors: DataFrame) -> DataFrame:
    """For each language and source, as ``group``, the estimate of its narrowest group that has enough documents."""
    found = robust_estimates(vectors.withColumn("group", F.explode(_levels("lang", "source"))))
    wider = found.where("group.level = 0").select(F.col("group").alias("judged"), F.explode(_levels("group.lang", "group.source")).alias("group"))
    fit = wider.join(found, "group").where(F.expr(f"n >= {LEAST} or group.level = 2"))
    values = [name for name in found.columns if name not in ("group", "n")]
    best = fit.groupBy("judged").agg(F.min_by(F.struct(*values), "group.level").alias("best"))
    return stored(best.select(F.col("judged").alias("group"), "best.*"), "outliers")


def judge(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The statistics of every row with base_failed, distance and kept.

    Rows with fewer than 20 words or more than 30 % repeated words fail at
    once and have no distance.  Null is a language and a source of its own.
    """
    stats = stored(text_statistics(df, key, text), "outliers")
    stats = stats.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")).withColumn("group", _levels("lang", "source")[0])
    vectors = stats.where("not base_failed").withColumns({f"x{i}": F.expr(feature) for i, feature in enumerate(FEATURES)})
    found = judging_estimates(vectors)
    judged = vectors.join(found, "group").withColumn("distance", F.expr(_distance())).select(*stats.columns, "distance")
    failed = stats.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.union(failed).withColumn("kept", F.coalesce(F.col("distance") <= LIMIT, F.lit(False))).drop("group")
