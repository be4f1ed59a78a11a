"""Near-duplicate product pages by MinHash over 3-word shingles.

Visible page text is tokenised and shingled with built-in expressions and
each shingle hashed to 64 bits. A vectorised pandas UDF turns each
hash set into a MinHash signature. Pages with the same set are one text from then on. Each
text's signature is cut into bands, and texts sharing a band give candidate pairs (an equi-join
on the band hash, never a cross join). Candidates are scored with their exact Jaccard similarity
over the hash sets, so every reported value is exact, and last expanded to their pages; with 24
bands of 8 rows a pair at similarity 0.95 is missed with probability below 1e-11.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType

from seamline.functions import minhash as MH
from seamline.session import checkpoint_dir
from seamline.sources.pages import is_ok, parse_pages
from seamline.sources.tables import crawl_pages

BANDS = 24
ROWS = 8

# The numpy helper is shipped to executors by value.
cloudpickle.register_pickle_by_value(MH)
_A, _B = MH.hash_params(BANDS * ROWS)


def minhash_signature(col: F.Column) -> F.Column:
    """MinHash signature (BANDS * ROWS values) of an array of 64-bit hashes."""
    a, b = _A, _B

    def signature(hashes: pd.Series) -> pd.Series:
        return MH.signatures(hashes, a, b)

    return pandas_udf(signature, ArrayType(LongType()))(col)


def shingle_hashes(text: F.Column, k: int = 3) -> F.Column:
    """Distinct 64-bit hashes of the k-word shingles of lower-cased text."""
    def hashes(words: F.Column) -> F.Column:
        n = F.size(words)
        starts = F.when(n >= k, F.sequence(F.lit(1), n - k + 1)).when(n > 0, F.array(F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, k), " "))))

    # As the element of an array the words are a value; as an expression each shingle would split the text anew.
    words = F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")
    return F.transform(F.array(words), hashes)[0]


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Distinct pairs of ``text_id``, ``a < b``, of different texts that share a band."""
    bands = texts.select("text_id", F.posexplode(F.array(*[
        F.xxhash64(F.slice("sig", b * ROWS + 1, ROWS)) for b in range(BANDS)])).alias("band", "bucket"))
    left, right = (bands.withColumnRenamed("text_id", name) for name in "ab")
    return left.hint("merge").join(right, ["band", "bucket"]).filter("a < b").select("a", "b").distinct()


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    """Exact Jaccard similarity of two arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pages(spark: SparkSession, data_dir: str,
                         threshold: float = 0.8) -> DataFrame:
    """Pairs of stored product pages whose visible text is nearly the same,
    with their exact shingle Jaccard similarity (at least ``threshold``)."""
    pages = (crawl_pages(spark, data_dir).filter(is_ok())
             .filter(F.col("url").contains("/productpage.")))
    parsed = parse_pages(pages, ["page_id"], with_text=True)
    checkpoint_dir(spark)
    sets = (parsed.select("page_id", shingle_hashes(F.col("page.visible_text")).alias("h"))
            .filter(F.size("h") > 0).withColumn("text_id", F.xxhash64(F.array_sort("h"))).checkpoint())
    members = sets.select("page_id", "text_id")
    texts = (sets.dropDuplicates(["text_id"]).select("text_id", "h")
             .withColumn("sig", minhash_signature(F.col("h"))).checkpoint())
    # Judged by the size of the compressed pages, the tables of these joins would seem small enough
    # to go whole through the driver to every executor. Hence the hints.
    hashes = texts.select("text_id", "h").hint("merge")
    similar = (candidate_pairs(texts)
               .join(hashes.withColumnsRenamed({"text_id": "a", "h": "ha"}), "a")
               .join(hashes.withColumnsRenamed({"text_id": "b", "h": "hb"}), "b")
               .select("a", "b", jaccard(F.col("ha"), F.col("hb")).alias("similarity"))
               .filter(F.col("similarity") >= threshold))
    ma, mb = (members.select(F.col("page_id").alias(f"p{x}"), F.col("text_id").alias(x)).hint("merge") for x in "ab")
    across = similar.join(ma, "a").join(mb, "b").select(
        F.least("pa", "pb").alias("page_a"), F.greatest("pa", "pb").alias("page_b"), "similarity")
    within = ma.join(mb, (F.col("a") == F.col("b")) & (F.col("pa") < F.col("pb"))).select(
        F.col("pa").alias("page_a"), F.col("pb").alias("page_b"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within)
