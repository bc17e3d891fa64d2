"""Path-level entry points for the lookups and prepared tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casetally.plans.prepared import SupportData


def roster_teams(spark: SparkSession, data_dir: str, keep_tam: bool = False) -> DataFrame:
    return SupportData.from_dir(spark, data_dir).roster_teams(keep_tam)


def staff_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return SupportData.from_dir(spark, data_dir).staff_start_dates


def svc_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return SupportData.from_dir(spark, data_dir).svc_monthly


def cases_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return SupportData.from_dir(spark, data_dir).cases_monthly


def svc_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return SupportData.from_dir(spark, data_dir).svc_enriched


def svc_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return SupportData.from_dir(spark, data_dir).svc_coded


def cases_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return SupportData.from_dir(spark, data_dir).cases_daily
