"""Jobs over the cohort table (``cohort_variants.parquet``) and long attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varcove.operators import alleles, cohort_stats, deletions, independence, models, reports, sites, structure, zygosity
from varcove.operators.flatten import pivot_attributes, vcf_to_wide
from varcove.sources.tables import read_table


def cohort_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cohort_variants")


def run_count_by_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_by_sample(cohort_of(spark, tables_dir))


def run_count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.count_rows(cohort_of(spark, tables_dir))


def run_preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview_rows(cohort_of(spark, tables_dir), 20)


def run_top_by_first_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_by_first_column(cohort_of(spark, tables_dir), 20)


def run_variants_per_chrom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.variants_per_chrom(cohort_of(spark, tables_dir))


def run_genotype_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.genotype_counts(cohort_of(spark, tables_dir))


def run_filter_pass_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.filter_pass_rate(cohort_of(spark, tables_dir))


def run_variant_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.variant_type_counts(cohort_of(spark, tables_dir))


def run_titv_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.titv_ratio(cohort_of(spark, tables_dir))


def run_known_variant_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.known_variant_fraction(cohort_of(spark, tables_dir))


def run_depth_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.depth_histogram(cohort_of(spark, tables_dir))


def run_sample_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.sample_quality_summary(cohort_of(spark, tables_dir))


def run_heterozygosity_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.heterozygosity_ratio(cohort_of(spark, tables_dir))


def run_missing_genotype_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.missing_genotype_rate(cohort_of(spark, tables_dir))


def run_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.window_counts(cohort_of(spark, tables_dir))


def run_phase_set_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.phase_set_summary(cohort_of(spark, tables_dir))


def run_typed_cohort_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.typed_cohort_view(cohort_of(spark, tables_dir))


def run_region_query(
    spark: SparkSession, tables_dir: str, chrom: str, start: int, end: int
) -> DataFrame:
    return cohort_stats.region_query(cohort_of(spark, tables_dir), chrom, start, end)


def run_lookup_by_variant_id(spark: SparkSession, tables_dir: str, ids: DataFrame) -> DataFrame:
    return cohort_stats.lookup_by_variant_id(cohort_of(spark, tables_dir), ids)


def run_approx_depth_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.approx_depth_quantiles(cohort_of(spark, tables_dir))


def run_cohort_site_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.cohort_site_frequency(cohort_of(spark, tables_dir))


def run_top_shared_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.top_shared_sites(cohort_of(spark, tables_dir), 100)


def run_sample_pair_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.sample_pair_sharing(cohort_of(spark, tables_dir))


def run_related_sample_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.related_sample_groups(spark, cohort_of(spark, tables_dir), 0.5)


def run_approx_distinct_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.approx_distinct_sites(cohort_of(spark, tables_dir))


def run_approx_sample_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.approx_sample_similarity(cohort_of(spark, tables_dir))


def run_variant_filter_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.variant_filter_classifier(cohort_of(spark, tables_dir))


def run_attribute_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.attribute_key_profile(read_table(spark, tables_dir, "variant_attributes"))


def run_pivot_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot_attributes(read_table(spark, tables_dir, "variant_attributes"))


def distinct_ids_like(rows: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Distinct id values starting with ``prefix`` and ending with ``suffix``."""
    return rows.select("id").where(
        F.col("id").startswith(prefix) & F.col("id").endswith(suffix)
    ).distinct()


def run_sample_qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_stats.sample_qc_summary(cohort_of(spark, tables_dir))


def run_allele_count_spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.allele_count_spectrum(cohort_of(spark, tables_dir))


def run_similar_sample_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sites.similar_sample_pairs(cohort_of(spark, tables_dir), 0.5)


def run_normalize_alleles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alleles.normalize_alleles(cohort_of(spark, tables_dir))


def run_annotate_batch_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alleles of the samples in ``vcf_lines``, annotated from the cohort."""
    batch = vcf_to_wide(read_table(spark, tables_dir, "vcf_lines"), ["ad", "gt"])
    return alleles.annotate_batch_frequency(batch, cohort_of(spark, tables_dir))


def run_sample_principal_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return structure.sample_principal_components(cohort_of(spark, tables_dir))


def people_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort whose samples share sites by descent."""
    return read_table(spark, tables_dir, "population_variants")


def run_runs_of_homozygosity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zygosity.runs_of_homozygosity(people_of(spark, tables_dir))


def run_hardy_weinberg_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zygosity.hardy_weinberg_test(people_of(spark, tables_dir))


def run_merge_deletion_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deletions.merge_deletion_calls(people_of(spark, tables_dir))


def run_independent_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return independence.independent_sites(people_of(spark, tables_dir))
