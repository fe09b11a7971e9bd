"""Small hand-made inputs with known results. Every row is made up for the
tests: names, ids, cities and amounts are invented."""

from __future__ import annotations

CITY_SCHEMA = "city string, state_id string, state_name string, county_name string, population int, zips string"

CITY_ROWS = [
    ("Springfield", "IL", "Illinois", "Sangamon", 114000, "62701 62702 62703"),
    ("Springfield", "MO", "Missouri", "Greene", 169000, "65801"),
    ("Midway", "TX", "Texas", "Madison", 200, "75852"),
    ("Midway", "TX", "Texas", "Hidalgo", 4700, "78501  78502"),
    ("Peoria", "IL", "Illinois", "Peoria", 113000, "61602"),
    ("Austin", "TX", "Texas", "Travis", 960000, ""),
    ("Reno", "NV", "Nevada", "Washoe", 264000, None),
]

CLAIM_COLUMNS = [
    "npi", "nppes_provider_last_org_name", "nppes_provider_first_name", "nppes_provider_city",
    "nppes_provider_state", "specialty_description", "years_of_exp", "drug_name", "total_claim_count",
    "total_day_supply", "total_drug_cost",
]

CLAIM_ROWS = [
    ("101", "ADAMS", "ANA", "SPRINGFIELD", "IL", "Cardiology", "20 yrs", "DRUG A", "90", "900", "100.50"),
    ("101", "ADAMS", "ANA", "SPRINGFIELD", "IL", "Cardiology", "20 yrs", "DRUG B", "79", "790", "80.00"),
    ("101", "ADAMS", "ANA", "SPRINGFIELD", "IL", "Cardiology", "20 yrs", "DRUG C", None, "300", "30.25"),
    ("101", "ADAMS", "ANA", "SPRINGFIELD", "IL", "Cardiology", "20 yrs", None, "1000", "10", "1.00"),
    ("102", "BAKER CLINIC", None, "SPRINGFIELD", "IL", "Clinic", "exp 50.9", "DRUG A", "90", "450", "55.00"),
    ("103", "CHEN", "CAM", "SPRINGFIELD", "IL", "Oncology", "-30", "DRUG A", "70.9", "700", "70.00"),
    ("104", "DIAZ", "DEV", "Springfield", "IL", "Oncology", "35", "DRUG A", "60", "600", "60.00"),
    ("105", "EVANS", "ELI", "SPRINGFIELD", "IL", "Dentist", "40", "DRUG A", "50", "500", "50.00"),
    ("106", "FOX", "FIN", "SPRINGFIELD", "IL", "Dentist", "19", "DRUG A", "500", "5000", "500.00"),
    ("107", "GRAY", "GUS", "SPRINGFIELD", "MO", "Dentist", "51", "DRUG A", "400", "4000", "400.00"),
    ("108", "HALL", "HAL", "SPRINGFIELD", "MO", "Dentist", "n/a", "DRUG A", "7", "70", "7.00"),
    (None, "IVES", "IRA", "SPRINGFIELD", "MO", "Dentist", "30", "DRUG A", "999", "9990", "999.00"),
    ("109", "JONES", "JO", "MIDWAY", "TX", "Neurology", "25", "DRUG A", "10", "100", "10.00"),
    ("109", "JONES", "JO", "MIDWAY", "TX", "Neurology", "25", "DRUG B", "abc", "20", "2.00"),
    ("110", None, None, "AUSTIN", "TX", None, "45", "DRUG A", None, "40", "4.00"),
    ("111", "LEE", "LOU", "RENO", "NV", "Urology", "33", "DRUG A", "5", "50", "5.00"),
    ("111", "LEE", "LOU", "MIDWAY", "TX", "Urology", "10", "DRUG B", "9", "90", "9.00"),
    ("111", "LEE", "LOU", "RENO", "NV", "Urology", "33", "DRUG C", None, "70", "7.00"),
    ("112", "MOSS", "MAX", "NOWHERE", None, "Urology", "22", "DRUG A", "3", "30", "3.00"),
]

EXPECTED_CITY_REPORT = [
    ("SPRINGFIELD", "ILLINOIS", "SANGAMON", 114000, 3, 964, 5),
    ("SPRINGFIELD", "MISSOURI", "GREENE", 169000, 1, 407, 2),
    ("MIDWAY", "TEXAS", "MADISON", 200, 1, 19, 2),
    ("MIDWAY", "TEXAS", "HIDALGO", 4700, 3, 19, 2),
    ("AUSTIN", "TEXAS", "TRAVIS", 960000, 1, None, 1),
    ("RENO", "NEVADA", "WASHOE", 264000, None, 12, 1),
]

EXPECTED_TOP_PRESCRIBERS = [
    ("101", "ANA ADAMS", "IL", "USA", 20, 90, "900", "100.50"),
    ("102", "BAKER CLINIC", "IL", "USA", 50, 90, "450", "55.00"),
    ("101", "ANA ADAMS", "IL", "USA", 20, 85, "300", "30.25"),
    ("101", "ANA ADAMS", "IL", "USA", 20, 79, "790", "80.00"),
    ("103", "CAM CHEN", "IL", "USA", 30, 70, "700", "70.00"),
    ("104", "DEV DIAZ", "IL", "USA", 35, 60, "600", "60.00"),
    ("109", "JO JONES", "TX", "USA", 25, 10, "100", "10.00"),
    ("109", "JO JONES", "TX", "USA", 25, None, "20", "2.00"),
    ("110", "", "TX", "USA", 45, None, "40", "4.00"),
    ("111", "LOU LEE", "NV", "USA", 33, 7, "70", "7.00"),
    ("111", "LOU LEE", "NV", "USA", 33, 5, "50", "5.00"),
    ("112", "MAX MOSS", None, "USA", 22, 3, "30", "3.00"),
]


def cities(spark):
    return spark.createDataFrame(CITY_ROWS, CITY_SCHEMA)


def claims(spark):
    schema = ", ".join(f"{c} string" for c in CLAIM_COLUMNS)
    return spark.createDataFrame(CLAIM_ROWS, schema)
