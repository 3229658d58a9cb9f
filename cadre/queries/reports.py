"""Queries for individual metrics, charts and listings based on the published roster."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cadre import labels
from cadre.operators import enrich, facets, pay, reports, views
from cadre.schemas import ROSTER_FIELDS
from cadre.sources.tables import load

# Cutoff date for tenure. Fixed rather than read from the system clock, so reruns are deterministic.
AS_OF = date(2026, 2, 28)


def enrich_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the roster with class, entry date, entry year and role classification."""
    return enrich.enrich_roster(load(spark, data_dir, "published_roster"))


def classify_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct role label by type and level."""
    return enrich.classify_roles(load(spark, data_dir, "published_roster"))


def entry_year_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare entries per year under the legacy and current dashboard rules."""
    return enrich.compare_entry_year_rules(load(spark, data_dir, "published_roster"))


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall headcount, role share, distinct agency count and most common entry year."""
    return reports.compute_kpis(enrich_roster(spark, data_dir))


def mean_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean public service tenure in years."""
    return reports.mean_tenure(enrich_roster(spark, data_dir), AS_OF)


def top_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest agencies."""
    return reports.top_agencies(load(spark, data_dir, "published_roster"))


def top_agency_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff of the ten largest agencies."""
    roster = load(spark, data_dir, "published_roster")
    return reports.restrict_to_top_agencies(roster).select(*ROSTER_FIELDS)


def top_agencies_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest agencies, broken down by role flag."""
    return reports.top_agencies_by_role(load(spark, data_dir, "published_roster"))


def agency_role_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's headcount, role holder count and role rate."""
    return reports.compute_agency_role_rate(load(spark, data_dir, "published_roster"))


def top_agencies_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen agencies by role rate among those with at least three people."""
    return reports.top_agencies_by_rate(load(spark, data_dir, "published_roster"))


def grade_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by grade and role flag."""
    return reports.count_by_grade_and_role(load(spark, data_dir, "published_roster"))


def entries_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by year of entry into public service."""
    return reports.count_entries_by_year(enrich_roster(spark, data_dir))


def class_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by class and role flag."""
    return reports.class_by_role(enrich_roster(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's headcount and share of the total."""
    return reports.class_distribution(enrich_roster(spark, data_dir))


def class_role_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate class and role flag for a heat map."""
    return reports.build_class_role_matrix(enrich_roster(spark, data_dir))


def role_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of role holders across FCE and other roles."""
    return reports.compute_role_type_distribution(enrich_roster(spark, data_dir))


def level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count FCE role holders by level."""
    return reports.compute_level_histogram(enrich_roster(spark, data_dir))


def mean_level_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean FCE level per class."""
    return reports.mean_level_by_class(enrich_roster(spark, data_dir))


def years_to_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute years of service at appointment for each FCE level."""
    return reports.compute_years_to_role(enrich_roster(spark, data_dir))


def detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the role holders who entered public service in 2010."""
    selection = facets.Selection(has_role=labels.YES, entry_year="2010")
    return views.build_detail_view(enrich_roster(spark, data_dir), selection)


def search_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for people at foundations or in roles of level 13 to 17."""
    return views.search_roster(enrich_roster(spark, data_dir), "^fundação|nível 1[3-7]")


def load_pay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the role pay table with exact amounts."""
    return pay.parse_pay_table(load(spark, data_dir, "pay_rates"))


def role_cost_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost of each agency's FCE roles."""
    roster = load(spark, data_dir, "published_roster")
    return pay.role_cost_by_agency(roster, load_pay_table(spark, data_dir))
