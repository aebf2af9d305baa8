"""Chart datasets, statistics and summaries: each job reads a folder of raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULTS, Settings
from ..operators import datasets, planning, reports, summaries, territory
from ..tables import RegionalTables


def _t(spark, folder, settings):
    return RegionalTables(spark, folder, settings)


def _supply(t: RegionalTables) -> DataFrame:
    return reports.supply_report(t.departments, reports.registered_level_counts(t.school_register, t.settings))


def _rates(t: RegionalTables) -> DataFrame:
    return datasets.per_capita_rates(t.departments, t.employment, t.schools)


def employment_by_province(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Employees per province, largest first, labelled in millions."""
    t = _t(spark, folder, settings)
    return datasets.employment_by_province(t.departments, t.employment)


def population_vs_schools(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Age-band population against mainstream schools, one point per department and level."""
    return datasets.population_vs_schools(_supply(_t(spark, folder, settings)))


def population_per_school(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """School-age population per mainstream school at each level and department."""
    return datasets.population_per_school(datasets.population_vs_schools(_supply(_t(spark, folder, settings))))


def school_level_gaps(spark: SparkSession, folder: str, percentile: float = 0.9,
                      settings: Settings = DEFAULTS) -> DataFrame:
    """Departments whose population per mainstream school at a level is above the national percentile."""
    per_school = datasets.population_per_school(datasets.population_vs_schools(_supply(_t(spark, folder, settings))))
    return datasets.school_level_gaps(per_school, percentile)


def school_medians(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Median mainstream level count per department of each province, smallest first."""
    return datasets.school_medians(_supply(_t(spark, folder, settings)))


def school_box_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Quartiles, whiskers and outliers of school counts per department within each province."""
    return datasets.school_box_summary(_supply(_t(spark, folder, settings)))


def approx_school_box_summary(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Approximate quartiles of school counts per province, for very many departments."""
    return datasets.approx_box_summary(_supply(_t(spark, folder, settings)))


def per_capita_rates(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Employees and registered schools per thousand inhabitants of every department."""
    return _rates(_t(spark, folder, settings))


def rates_linear_fit(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Least-squares line of employees per thousand on schools per thousand."""
    return datasets.rates_linear_fit(_rates(_t(spark, folder, settings)))


def departments_employment_vs_schools_by_province(spark: SparkSession, folder: str,
                                                  settings: Settings = DEFAULTS) -> DataFrame:
    """The same line fitted within each province."""
    t = _t(spark, folder, settings)
    return datasets.rates_linear_fit_by_province(_rates(t), t.departments)


def top_departments_by_employment_rate(spark: SparkSession, folder: str, k: int | None = None,
                                       settings: Settings = DEFAULTS) -> DataFrame:
    """The k departments with most employees per thousand inhabitants."""
    return datasets.top_by_employment_rate(_rates(_t(spark, folder, settings)), k or settings.top_k)


def gender_share_by_sector(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Women's share of employees per catalogued sector, with display labels."""
    t = _t(spark, folder, settings)
    return datasets.gender_share_by_sector(t.employment, t.activities, settings.women, settings.label_width)


def share_extremes(spark: SparkSession, folder: str, k: int | None = None,
                   settings: Settings = DEFAULTS) -> DataFrame:
    """Top and bottom sectors by women's share, reversed, beside the national share."""
    t = _t(spark, folder, settings)
    return datasets.share_extremes(t.employment, t.activities, k or settings.extremes_k, settings.women,
                                   settings.label_width)


def national_female_share(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Women's share of all employees of the report year, nationwide."""
    return datasets.national_share(_t(spark, folder, settings).employment, settings.women)


def gender_share_by_department(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Women's share of employees per known department."""
    t = _t(spark, folder, settings)
    return datasets.gender_share_by_department(t.departments, t.employment, settings.women)


def employment_by_activity_prefix(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Employees per province and 3-digit activity prefix."""
    t = _t(spark, folder, settings)
    return summaries.employment_by_activity_prefix(t.departments, t.employment)


def employment_by_sector_gender(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Employees, establishments and exporting firms per catalogued sector and gender."""
    t = _t(spark, folder, settings)
    return summaries.employment_by_sector_gender(t.employment, t.activities)


def schools_by_sector(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Registered schools per department code and management sector."""
    return summaries.schools_by_sector(_t(spark, folder, settings).schools)


def level_counts_by_province(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Mainstream school levels per province and level."""
    t = _t(spark, folder, settings)
    return summaries.level_counts_by_province(t.departments, t.school_register, settings)


def province_department_counts(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Distinct departments and census population per province."""
    return summaries.province_department_counts(_t(spark, folder, settings).departments)


def population_bands_by_province(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """School-age and total population per province."""
    return summaries.population_bands_by_province(_t(spark, folder, settings).departments)


def establishments_by_department(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Employment totals per department code of the report year, unknown codes included."""
    return summaries.establishments_by_department(_t(spark, folder, settings).employment, settings.women)


def employment_trend_by_year(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Employees per province and year over every published year."""
    t = _t(spark, folder, settings)
    return summaries.employment_trend_by_year(t.departments, t.employment_records, settings)


def approx_distinct_schools_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Register rows and estimated distinct schools per jurisdiction."""
    return summaries.approx_distinct_schools(RegionalTables(spark, folder).school_register)


def employment_change_by_department(spark: SparkSession, folder: str, year: int | None = None,
                                    settings: Settings = DEFAULTS) -> DataFrame:
    """Employees per department in the report year against the year before."""
    t = _t(spark, folder, settings)
    return summaries.employment_change_by_department(
        t.departments, t.employment_records, year or settings.report_year, settings)


def sector_concentration_by_province(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Herfindahl index of report-year employment over catalogued sectors, per province."""
    t = _t(spark, folder, settings)
    return summaries.sector_concentration(t.departments, t.employment, t.activities)


def employment_shift_share(spark: SparkSession, folder: str, year: int = 2022, base_year: int = 2021,
                           settings: Settings = DEFAULTS) -> DataFrame:
    """Each department's change in employees, split into national growth, sector mix and a local rest."""
    return territory.employment_shift_share(_t(spark, folder, settings).employment_records, year, base_year, settings)


def territorial_concentration(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """How unevenly population, employees and schools are spread over departments."""
    return territory.territorial_concentration(_rates(_t(spark, folder, settings)))


def school_age_projection(spark: SparkSession, folder: str, years: int = 3, settings: Settings = DEFAULTS) -> DataFrame:
    """School-age population per department and level in some years' time, and the schools it will need."""
    t = _t(spark, folder, settings)
    return planning.school_age_projection(t.census_cells, t.school_register, years, settings)


def school_supply_drivers(spark: SparkSession, folder: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Whether the number of schools per department follows its population or its employment."""
    return planning.school_supply_drivers(_rates(_t(spark, folder, settings)))
