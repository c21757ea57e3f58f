"""Equal texts found through recipes of content-defined chunks.

Blanks are removed and each text is cut where its own characters say so, so equal passages are cut alike wherever
they stand.  Distinct chunks are brought together once, by content, which verifies that no two of them share an
identifier.  From then on a document is its recipe, the ordered list of its chunks' identifiers: comparing recipes is comparing
texts, and long documents are not moved again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.storage import saved
from gridcast.sources.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
#: A chunk has at least 512 characters and ends after three letters from a to f, or at 8192 characters.
CHUNK = r"(?s).{509,8189}?[a-f]{3}|.{1,8192}"


def without_blanks(text: Column) -> Column:
    """The characters of a text that count; null has none."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), BLANKS, "")


def identifiers(chunks: Column, seed: int) -> Column:
    """128-bit identifiers of a list of chunks."""
    return F.transform(chunks, lambda c: F.struct(F.xxhash64(F.lit(2 * seed), c).alias("a"), F.xxhash64(F.lit(2 * seed + 1), c).alias("b")))


def verified_seed(chunks: DataFrame, chunk_col: str) -> int:
    """The first seed whose identifiers tell all distinct chunks of ``chunks`` apart."""
    distinct = chunks.select(F.explode(chunk_col).alias("chunk")).distinct()
    seed = 0
    while True:
        shared = distinct.select(F.explode(identifiers(F.array("chunk"), seed)).alias("id")).groupBy("id").count().where("count > 1")
        if shared.isEmpty():
            return seed
        seed += 1


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stands for each group of texts that are equal but for blanks.

    The longest original text stays, counted in characters, then the smallest id (a null id last).  Returns a row per document:
    ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the text without blanks.  Null texts count as empty and
    are equal to empty and blank ones.  Rows that repeat both id and text can't be told apart and are all marked as kept.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.length(F.col(text_col).cast("string")), F.lit(0)).alias("n_chars"),
                        without_blanks(F.col(text_col)).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    seed = verified_seed(texts.select(chunks.alias("chunks")), "chunks")
    recipes = saved(texts.select("id", "n_chars", identifiers(chunks, seed).alias("recipe"), F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")))
    best = F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id").alias("id")))
    groups = recipes.groupBy("recipe").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    longest = -F.col("best")["col1"] == F.col("n_chars")
    return (recipes.join(groups, "recipe")
            .select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
                    (longest & F.col("id").eqNullSafe(F.col("best.id"))).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all ``documents``, blanks aside."""
    return equal_texts(read_table(spark, data_dir, "documents"))
