"""Exports of warehouse rows to delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavola.functions import type_text_columns
from tavola.plans import inputs
from tavola.schemas import FIELDS
from tavola.sources import staged
from tavola.workspace import fresh_folder


def export_snapshot(rows: DataFrame, destination: str, single_file: bool = False) -> None:
    """Write the 20 snapshot columns as staged text with display headers (fails if it exists)."""
    staged.write_tsv(rows.select(*FIELDS), destination, single_file=single_file)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """An exported folder read back and typed as the snapshot."""
    return type_text_columns(staged.read_tsv(spark, folder)).select(*FIELDS)


def tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every sighting to a new folder and read it back; every value survives."""
    folder = fresh_folder(spark, "export")
    export_snapshot(inputs.sightings(spark, data_dir), folder)
    return read_export(spark, folder)
