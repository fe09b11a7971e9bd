"""Entry points for the grouped summaries and rankings over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import reports, summaries
from rxledger.plans import inputs

PIVOT_YEAR = 2025


def prescriber_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim, day-supply and cost totals per prescriber."""
    return summaries.prescriber_totals(inputs.cleaned_claims(spark, base_dir))


def top_prescribers_by_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top five prescribers per state by summed claims, 20-50 years of experience."""
    return summaries.top_prescribers_by_total(inputs.cleaned_claims(spark, base_dir))


def state_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state rows, prescribers, drugs, claims and cost."""
    return summaries.state_summary(inputs.cleaned_claims(spark, base_dir))


def drug_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drug claims, prescribers, cost and cost per claim."""
    return summaries.drug_summary(inputs.cleaned_claims(spark, base_dir))


def top_drugs_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most prescribed drugs of each state."""
    return summaries.top_drugs_per_state(inputs.cleaned_claims(spark, base_dir))


def beneficiary_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims per beneficiary by state and specialty."""
    return summaries.beneficiary_summary(inputs.cleaned_claims(spark, base_dir, keep=("bene_count",)))


def specialty_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per specialty prescribers, rows, claims and mean claims per row."""
    return summaries.specialty_summary(inputs.cleaned_claims(spark, base_dir))


def city_report_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """City report rolled up to county, state and grand totals."""
    report = reports.city_report(inputs.cleaned_cities(spark, base_dir), inputs.claims(spark, base_dir))
    return summaries.city_report_rollup(report)


def state_city_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten cities of each state with the most claims."""
    report = reports.city_report(inputs.cleaned_cities(spark, base_dir), inputs.claims(spark, base_dir))
    return summaries.state_city_ranks(report)


def state_prescriber_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prescribers per 100,000 residents per state."""
    return summaries.state_prescriber_density(inputs.cities(spark, base_dir), inputs.cleaned_claims(spark, base_dir))


def experience_band_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim activity by ten-year experience band."""
    return summaries.experience_band_summary(inputs.cleaned_claims(spark, base_dir))


def monthly_claim_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly claims per state with the previous month and a running total."""
    return summaries.monthly_claim_trend(inputs.cleaned_claims(spark, base_dir, keep=("service_month",)))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and files per service month that landed over 30 days late."""
    return summaries.late_arrivals(inputs.claims(spark, base_dir))


def prescriber_top_drug(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each prescriber's top drug and its share of their claims."""
    return summaries.prescriber_top_drug(inputs.cleaned_claims(spark, base_dir))


def cost_per_claim_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prescribers with an outlying cost per claim among specialty peers."""
    return summaries.cost_per_claim_outliers(inputs.cleaned_claims(spark, base_dir))


def cost_percentiles_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of cost per claim per specialty."""
    return summaries.cost_percentiles_by_specialty(inputs.cleaned_claims(spark, base_dir))


def prescriber_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deciles of prescribers by total claims within each state."""
    return summaries.prescriber_deciles(inputs.cleaned_claims(spark, base_dir))


def drug_pareto_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of drugs making up 80 percent of each state's claims."""
    return summaries.drug_pareto_by_state(inputs.cleaned_claims(spark, base_dir))


def drug_month_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drug monthly claim totals of the reporting year, side by side."""
    return summaries.drug_month_pivot(inputs.cleaned_claims(spark, base_dir, keep=("service_month",)), PIVOT_YEAR)


def generic_brand_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each state's claims written under the generic name."""
    return summaries.generic_brand_mix(inputs.cleaned_claims(spark, base_dir, keep=("generic_name",)))


def specialty_drug_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drugs most characteristic of each specialty by lift."""
    return summaries.specialty_drug_lift(inputs.cleaned_claims(spark, base_dir))


def prescriber_month_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active months, first and last month and gaps per prescriber."""
    return summaries.prescriber_month_activity(inputs.cleaned_claims(spark, base_dir, keep=("service_month",)))
