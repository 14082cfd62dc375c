"""Document fingerprints by consistent weighted sampling, in DataFrame functions only.

A text's terms are its five-word shingles, weighted by how often they occur. Each
term draws a sample from gamma variates that depend on the term alone (Ioffe, 2010):
the term and a level of its weight, so that two texts draw the same sample with the
probability of their generalised Jaccard similarity. Terms are dealt to bins by their
hash and each bin keeps its lowest sample; a term is thus drawn once instead of once
for every place of the signature, and a short text is compared term by term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

#: Places of a signature; a power of two.
BINS = 128


def _uniform(bits: Column, shift: int, width: int) -> Column:
    """A number between 0 and 1 from ``width`` bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1)) + 0.5) / float(1 << width)


def _sample(term: Column, weight: Column) -> Column:
    """Bin (7 bits), rank (40) and code (16 bits) of a weighted term's sample in one number; the lowest rank wins."""
    first, second = F.xxhash64(term, F.lit(1)), F.xxhash64(term, F.lit(2))
    scale = -F.ln(_uniform(first, 0, 22) * _uniform(first, 22, 22))
    shift = _uniform(first, 44, 20)
    chance = -F.ln(_uniform(second, 0, 32) * _uniform(second, 32, 32))
    level = F.floor(F.ln(weight) / scale + shift)
    rank = F.ln(chance) - scale * (level - shift + 1)
    code = F.xxhash64(term, level).bitwiseAND(F.lit(0xFFFF))
    placed = F.floor((F.greatest(rank, F.lit(-127.0)) + 128.0) * float(1 << 32))
    return (F.shiftleft(term.bitwiseAND(F.lit(BINS - 1)), 56)
            .bitwiseOR(F.shiftleft(placed, 16)).bitwiseOR(code))


def signatures(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The signature of each text: ``keys``, which must tell the rows apart, and ``signature``.

    A signature is an array of numbers, bin * 65536 + code, one for each used bin. Words
    are split at white space and lower-cased. A null text counts as empty; all empty texts
    have the same signature. Rows already partitioned by some of the keys are not shuffled.
    """
    words = F.split(F.trim(F.lower(F.coalesce(F.col(text_col), F.lit("")))), r"\s+")
    # The first and last shingles reach beyond the text, so that short texts have several.
    places = F.explode(F.sequence(F.lit(1 - SHINGLE_WORDS), F.size("_words") - 1)).alias("_place")
    shingle = F.xxhash64(*[F.get("_words", F.col("_place") + k) for k in range(SHINGLE_WORDS)])
    terms = (texts.select(*keys, words.alias("_words")).select(*keys, "_words", places)
             .select(*keys, shingle.alias("_term")).groupBy(*keys, "_term").agg(F.count("*").alias("_weight")))
    samples = terms.select(*keys, F.col("_term").bitwiseAND(F.lit(BINS - 1)).alias("_bin"),
                           _sample(F.col("_term"), F.col("_weight").cast("double")).alias("_sample"))
    lowest = samples.groupBy(*keys, "_bin").agg(F.min("_sample").alias("_sample"))
    code = (F.col("_bin") * 65536 + F.col("_sample").bitwiseAND(F.lit(0xFFFF))).cast("int")
    return lowest.groupBy(*keys).agg(F.sort_array(F.collect_list(code)).alias("signature"))


def likeness(left: Column, right: Column) -> Column:
    """Share of the bins used by either signature in which both hold the same sample."""
    bins = [F.transform(x, lambda v: F.shiftright(v, 16)) for x in (left, right)]
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(*bins))


def signature_text(signature: Column) -> Column:
    """A signature as hexadecimal digits, six for each used bin."""
    return F.array_join(F.transform(signature, lambda v: F.lpad(F.hex(v), 6, "0")), "")


def in_id_order(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Number the rows in descending order of ids, in ranges of ids: adds ``bucket`` and, from 1, ``nth``.

    Rows with equal ids follow each other by a hash of their texts; rows without an id come
    last. Also returns, for each range, the first text of the range after it; the first of
    all follows the last. Only these texts travel between ranges.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / buckets for k in range(1, buckets)]
    bounds = sorted(set(docs.agg(F.percentile_approx(id_col, shares, 10 * buckets)).first()[0] or []))
    split = F.array(*map(F.lit, bounds)) if bounds else F.array().cast("array<long>")
    below = F.size(F.filter(split, lambda bound: bound <= F.col(id_col)))
    docs = docs.withColumn("bucket", F.when(F.col(id_col).isNull(), -1).otherwise(below))
    tie = F.xxhash64(text_col)
    heads = docs.groupBy("bucket").agg(F.max(F.struct(id_col, -tie, F.col(text_col).alias("text")))["text"].alias("text"))
    # One row for each range: this table needs no partitioning.
    downward = Window.orderBy(F.desc("bucket"))
    around = downward.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = heads.select("bucket", F.coalesce(F.lead("text").over(downward), F.first("text").over(around))
                             .alias("head"))
    in_order = Window.partitionBy("bucket").orderBy(F.desc_nulls_last(id_col), tie)
    # As many partitions as ranges: the terms of a partition then fit in memory.
    return docs.repartition(buckets, "bucket").withColumn("nth", F.row_number().over(in_order)), following


def run_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document and an edited copy, whose last third comes from the next document."""
    docs = (spark.read.parquet(f"{tables_dir}/documents.parquet")
            .select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    numbered, following = in_id_order(docs, "doc_id", "text")
    next_text = F.coalesce(F.lead("text").over(Window.partitionBy("bucket").orderBy("nth")), "head")
    n_chars, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third), F.substring("next_text", F.lit(1), third))
    pairs = (numbered.join(following, "bucket").withColumn("next_text", next_text)
             .select("bucket", "nth", "doc_id", n_chars.cast("long").alias("n_chars"), "text", edited.alias("edited")))
    both = signatures(pairs.select("bucket", "nth", F.posexplode(F.array("text", "edited")).alias("kind", "text")),
                      ["bucket", "nth", "kind"])
    signed = both.groupBy("bucket", "nth").agg(F.max(F.when(F.col("kind") == 0, F.col("signature"))).alias("own"),
                                               F.max(F.when(F.col("kind") == 1, F.col("signature"))).alias("changed"))
    heads = signatures(following.withColumnRenamed("head", "text"), ["bucket"]).withColumnRenamed("signature", "head")
    next_own = F.coalesce(F.lead("own").over(Window.partitionBy("bucket").orderBy("nth")), "head")
    return (pairs.select("bucket", "nth", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
            .join(signed, ["bucket", "nth"]).join(heads, "bucket").withColumn("following", next_own)
            .select("doc_id", "n_chars", "edited_sha256", signature_text(F.col("own")).alias("fingerprint"),
                    signature_text(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next")))
