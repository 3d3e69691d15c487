"""Reading legacy extracts and database tables.

Extracts arrive as one Parquet folder or file per table.  ``load`` returns a
lazy DataFrame, so Catalyst prunes columns and pushes filters into the scan of
whatever a job finally uses.  ``read_jdbc`` reads a live database table in
parallel slices on a numeric column.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formshift.sources.snapshots import exists

# Declared schemas of the legacy extracts (lower-case names, legacy types).
EXTRACT_SCHEMAS: dict[str, str] = {
    "forms": (
        "refid string, seq int, process_code string, status string, is_active string, "
        "created_by string, created_on timestamp_ntz, contractname string, blockname string, "
        "block_id string, regime string, blockcategory string, bid_round string, "
        "dos_contract string, consortium string, commentid string, ocr_avaiable string, "
        "option_code string, total_feespay string, extension_note string, "
        "name_auth_sig_contra string, designation string, upload_ocr string, "
        "scope_work string, fileref string"),
    "form_fields": "refid string, data_id string, data_value string, status string, row_no bigint",
    "form_labels": (
        "refid string, num_seq int, label_no string, label_text string, label_value string, "
        "label_type string, status string, created_by string, created_on timestamp_ntz"),
    "form_json": "refid string, sc_form_data_a string, created_on timestamp_ntz",
    "form_comments": (
        "id bigint, comment_id string, comment_data string, is_active string, "
        "created_on timestamp_ntz"),
    "work_items": "ref_id string, certificate_file string, logical_doc_id bigint",
    "user_map": "user_id bigint, migrated_user_id string, is_migrated int, user_mode string",
    "block_map": "block_id bigint, migrated_block_id int, regime string, block_name string",
    "file_sets": "fileref string, refid string, active string",
    "file_links": "ref_id string, file_id bigint, is_active int",
    "cms_files": (
        "file_id bigint, file_name string, file_label string, is_active int, "
        "created_on timestamp_ntz, logical_doc_id bigint, label_id int"),
    "statement_lines": (
        "prod_val_sta_id string, seq int, active string, table_class string, label_no string, "
        "label_text string, label_value string, mthly_roy_oil_usd string, "
        "mthly_roy_oil_inr string, mthly_roy_gas_usd string, mthly_roy_gas_inr string, "
        "oil_mt string, oil_bbl string, a_gas_m3 string, na_gas_m3 string, remarks string"),
}

# Column spellings that differ between legacy sources, mapped to one name.
KEY_ALIASES = {"ref_id_form": "refid", "comment_id_form": "commentid"}


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of one extract in any store Spark reads: ``<dir>/<name>`` if only that exists, else ``<dir>/<name>.parquet``."""
    single, folder = os.path.join(source_dir, f"{name}.parquet"), os.path.join(source_dir, name)
    return folder if not exists(spark, single) and exists(spark, folder) else single


def load(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazy scan of one extract."""
    return spark.read.parquet(table_path(spark, source_dir, name))


def load_many(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: load(spark, source_dir, n) for n in names}


def small_extract(small_extracts: DataFrame, name: str) -> DataFrame:
    """One of the extracts that share a table, without exact repeats (which have the same line number)."""
    return small_extracts.where(F.col("extract") == F.lit(name)).dropDuplicates(["line_no"])


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int = 64) -> DataFrame:
    """Parallel scan of a database table, sliced on a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions))
    return reader.load()


def normalize_source(df: DataFrame, aliases: Mapping[str, str] | None = None) -> DataFrame:
    """Lower-case column names and apply key aliases (``REF_ID`` to ``refid`` and so on)."""
    aliases = {k.lower(): v for k, v in (aliases or {}).items()}
    renamed = {c: aliases.get(c.lower(), c.lower()) for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in renamed.items() if k != v})


def check_schema(df: DataFrame, declared: str) -> list[str]:
    """Problems with ``df`` against a declared DDL schema: missing columns or other types."""
    want = StructType.fromDDL(declared)
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in want.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    return problems


def exact_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (repeated extraction rows)."""
    return df.dropDuplicates()


def constant(value, dtype: str):
    return F.lit(value).cast(dtype)
