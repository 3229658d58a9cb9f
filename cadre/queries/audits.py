"""Data quality queries for the registry and the roster."""

from pyspark.sql import DataFrame, SparkSession

from cadre.operators import audits, conflicts, identity, spelling
from cadre.sources.tables import load


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all registry rows by processing outcome."""
    return audits.registry_reconciliation(load(spark, data_dir, "registry"))


def registry_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of each monthly dump."""
    return audits.registry_field_profile(load(spark, data_dir, "registry"))


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cohort member names that are shared by multiple people."""
    return audits.find_name_collisions(load(spark, data_dir, "registry"))


def suspect_grade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List people with an out-of-range grade step and when it first appeared."""
    return audits.audit_suspect_grades(load(spark, data_dir, "registry"))


def conflicting_links_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster values that depend on the order of a person's input rows."""
    return conflicts.find_order_dependent_values(load(spark, data_dir, "registry"))


def resolve_person_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which IDs belong to the same person."""
    return identity.resolve_person_identities(load(spark, data_dir, "registry"))


def agency_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split one agency across multiple report rows."""
    return spelling.agency_spelling_variants(load(spark, data_dir, "published_roster"))
