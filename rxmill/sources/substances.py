"""The list of substances under study."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.functions.text import strip
from rxmill.schemas import SUBSTANCE, SUBSTANCE_LIST_SCHEMA
from rxmill.sources import filesystem

# The antidepressants of section 4.3 of the British National Formulary, by chemical substance.
ANTIDEPRESSANTS = (
    "Agomelatine",
    "Amitriptyline hydrochloride",
    "Amoxapine",
    "Citalopram hydrobromide",
    "Citalopram hydrochloride",
    "Clomipramine hydrochloride",
    "Dosulepin hydrochloride",
    "Doxepin",
    "Duloxetine hydrochloride",
    "Escitalopram",
    "Fluoxetine hydrochloride",
    "Flupentixol hydrochloride",
    "Fluvoxamine maleate",
    "Imipramine hydrochloride",
    "Isocarboxazid",
    "Lofepramine hydrochloride",
    "Mianserin hydrochloride",
    "Mirtazapine",
    "Moclobemide",
    "Nefazodone hydrochloride",
    "Nortriptyline",
    "Oxitriptan",
    "Paroxetine hydrochloride",
    "Phenelzine sulfate",
    "Reboxetine",
    "Sertraline hydrochloride",
    "Tranylcypromine sulfate",
    "Trazodone hydrochloride",
    "Trimipramine maleate",
    "Tryptophan",
    "Venlafaxine",
    "Vortioxetine",
)


def read_substances(spark: SparkSession, path: str) -> DataFrame:
    """Read the substance list from a Parquet table, or from a text file with one name per line."""
    filesystem.require_path(spark, path, "substance list")
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SUBSTANCE_LIST_SCHEMA).parquet(path)
    substances_df = spark.read.text(path).select(strip(F.col("value")).alias(SUBSTANCE))
    return substances_df.filter(F.col(SUBSTANCE) != "")
