"""Helpers for resolving job input and output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dosewatch.analyses.drugs import with_drug_class
from dosewatch.sources.folder import Folder
from dosewatch.sources.releases import Releases
from dosewatch.sources.scratch import create_unique_folder


def open_tables(spark: SparkSession, data_dir: str) -> Folder:
    """Open the tables in `data_dir`, or its latest published release if it is a job target."""
    return Releases(Folder(spark, str(data_dir))).current()


def open_target(spark: SparkSession, target: str | None, purpose: str) -> Releases:
    """Open the releases under `target`, defaulting to a new shared folder named after `purpose`."""
    return Releases(
        Folder(spark, str(target)) if target else create_unique_folder(spark, purpose)
    )


def classified_fills(tables: Folder) -> DataFrame:
    """Load the fills that match an entry in `drug_keywords`, with their `drug_class`."""
    return with_drug_class(tables["medications"], tables["drug_keywords"])
