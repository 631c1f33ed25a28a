"""Source tables: declared schemas and readers.

Source systems export CSV, so every column of the client, identifier,
registry, city and directory-page tables is text. Readers declare that schema
instead of inferring one, which keeps leading zeros and blanks intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


CLIENTS_SCHEMA = _text_schema(
    "numero_personne_host", "raisoc1_nom", "raisoc2_prenom", "sigle",
    "no_rgcom", "centr_imm", "time", "categ",
)
IDENTIFIERS_SCHEMA = _text_schema(
    "numero_personne_host", "code_type_identifiant", "valeur_identifiant"
)
REGISTRY_SCHEMA = _text_schema(
    "bilid", "denomination", "sigle", "rc", "tribunal", "ice", "date_technique"
)
CITIES_SCHEMA = _text_schema("ville", "code_ville")
PAGES_SCHEMA = _text_schema("search_type", "query", "html")

SOURCE_SCHEMAS: dict[str, StructType] = {
    "personne_host": CLIENTS_SCHEMA,
    "identifiant_personne": IDENTIFIERS_SCHEMA,
    "signalitique_info": REGISTRY_SCHEMA,
    "villes": CITIES_SCHEMA,
    "directory_pages": PAGES_SCHEMA,
}

MATCH_COLUMNS = (
    "numero_personne_host", "bilid", "score", "jaccardDist",
    "rc_and_ct_client", "rc_and_ct_registry", "sigle_client", "sigle_registry",
    "ice_client", "ice_registry", "rs_client", "rs_registry", "match_time",
)
STANDARD_COLUMNS = ("raison_sociale", "sigle", "rc_and_ct", "ice")
LEDGER_COLUMNS = (
    "numero_personne_host", "bilid", "attempts_count", "similarity_score",
    "last_attempt_date",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``.

    Source tables get their declared all-text schema, so a file whose column
    types drifted fails instead of being silently re-typed.
    """
    reader = spark.read
    if name in SOURCE_SCHEMAS:
        reader = reader.schema(SOURCE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# How CSV files write null, and texts that could be taken for it.
NULL_MARK = "\\N"
NULL_LIKE = r"^\\+N$"


def read_csv_table(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read a CSV export, one file or a folder of them, with values untouched.

    Columns are found by the names in the header, in any order that all files
    share; a missing one raises a ValueError that names it. Blanks around values
    are kept, quotes escape by doubling, and a quoted value may span lines. An
    unquoted ``\\N`` or empty field is null, ``""`` is an empty text. Files whose
    values never span lines can be split among tasks with ``multi_line`` off.
    """
    def reader():
        return (
            spark.read.option("header", True)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("nullValue", NULL_MARK)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
        )

    header = reader().csv(path).columns
    if missing := [c for c in schema.names if c not in header]:
        raise ValueError(f"{path} lacks the column(s) {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema.fields}
    stored = StructType([StructField(c, types.get(c, StringType())) for c in header])
    rows = reader().option("enforceSchema", False).schema(stored).csv(path)
    return rows.select(*[
        F.when(F.col(f.name).rlike(NULL_LIKE), F.substring(f.name, 2, 1 << 30)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def as_field_map(df: DataFrame, table_name: str) -> DataFrame:
    """One row per input row: the table name and a map of column to value."""
    pairs = []
    for c in df.columns:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return df.select(F.lit(table_name).alias("table_name"), F.create_map(*pairs).alias("fields"))


def scan_sources(
    spark: SparkSession, folder: str, names: tuple[str, ...] = (
        "personne_host", "identifiant_personne", "signalitique_info", "villes",
    ),
) -> DataFrame:
    """All named source tables as (table_name, fields) rows, values as stored."""
    out = None
    for name in names:
        part = as_field_map(read_table(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def catalog_scan_companies(spark: SparkSession, table: str) -> DataFrame:
    """The client table from the catalog, company clients only (categ '3').

    The predicate is a plain equality, so it is pushed to the table scan.
    """
    return spark.table(table).where(F.col("categ") == "3")
