"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.session import new_work_dir

#: The six white-space characters that separate words.
SPACES = " \t\n\x0b\f\r"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, computed once and read back from a fresh folder under
    the shared checkpoint folder: it cuts lineage and outlives executors."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ids_as_text(df: DataFrame) -> DataFrame:
    """df with its doc_id as text: pandas would round large ids beside nulls."""
    return df.withColumn("doc_id", F.col("doc_id").cast("string"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def plain_spaces(text: Column) -> Column:
    """text with every white-space character as a plain space."""
    for character in SPACES[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return text


def without_spaces(text: Column) -> Column:
    return F.replace(plain_spaces(text), F.lit(" "), F.lit(""))


def words_of(text: Column) -> Column:
    """The text's words: its maximal runs of characters other than SPACES."""
    return F.array_remove(F.split(plain_spaces(text), " "), "")


def whole_row(df: DataFrame) -> Column:
    """All columns of df as one, safe from clashes with columns added later."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("doc")


def row_hash() -> Column:
    """A number for a row's doc_id and text together: it tells rows apart
    where ids are missing or repeated."""
    return F.xxhash64("doc_id", text_or_empty())


def one_row_each(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """For each different value in kept, which has one column, a row of docs
    with that key: the one with the longest text."""
    keys = kept.toDF("key")
    found = docs.select(key.alias("key"), whole_row(docs)).join(keys, "key", "left_semi")
    best = Window.partitionBy("key").orderBy(F.length("doc.text").desc_nulls_last(), "doc.text")
    return found.withColumn("place", F.row_number().over(best)).where("place = 1").select("doc.*")
