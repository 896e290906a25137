"""Device registries: rule and address-block matching, verdicts, identity and privacy.

The registration rules and address blocks are short fixed lists (a few
hundred rows for the whole world), while devices and senders grow with the
network. Both matches therefore avoid nested-loop joins:

* rules and distinct registrations are equi-joined on their first characters
  before a pattern is tried;
* address blocks are cut into fixed address bins and equi-joined on the bin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns that begin with two plain characters, of which neither is optional or repeated.
FIXED_START = "^[A-Za-z0-9]{2}(?![?*+{])"
# Width of the address bins used for the block range join.
ADDRESS_BIN = 4096
# Plausible registration shape: a short prefix, a hyphen and a suffix, or a US-style N number.
REGISTRATION_SHAPE = "[A-Z0-9]{1,2}-[A-Z0-9]{3,4}|N[A-Z0-9]{1,5}"
# Masked registrations that hide the aircraft's identity.
MASKED_REGISTRATION = "^[DF]-[Xx].{3}$"


def match_registration_rule(devices: DataFrame, rules: DataFrame, col: str = "registration") -> DataFrame:
    """Left join of devices to every rule whose pattern matches the whole registration
    (case-sensitive, untrimmed). Adds registration_iso2, registration_regex,
    registration_aircraft_types and registration_description; a device matching two rules
    gives two rows.

    Distinct registrations meet only rules that start with the same two characters, and the rules
    without a fixed beginning."""
    fixed = F.col("regex").rlike(FIXED_START) & ~F.col("regex").contains("|")
    keyed = rules.selectExpr("iso2 AS registration_iso2", "regex AS registration_regex",
                             "aircraft_types AS registration_aircraft_types", "description AS registration_description",
                             "regex").withColumn("_start", F.when(fixed, F.substring("regex", 1, 2)).otherwise(""))
    own = devices.select(F.col(col).alias("_own")).where("_own IS NOT NULL").distinct()
    own = own.withColumn("_start", F.explode(F.array_distinct(F.array(F.lit(""), F.substring("_own", 1, 2)))))
    matched = own.join(keyed, "_start").where(r"_own RLIKE concat('^(?:', regex, r')\z')").drop("_start", "regex")
    return devices.join(matched, F.col(col) == F.col("_own"), "left").drop("_own")


def match_address_block(devices: DataFrame, blocks: DataFrame, col: str = "address") -> DataFrame:
    """Left range join ``lower_limit <= address <= upper_limit`` as an equi-join on address bins.
    Adds icao24bit_iso2, icao24bit_lower_limit and icao24bit_upper_limit."""
    binned = blocks.select(
        F.col("iso2").alias("icao24bit_iso2"), F.col("lower_limit").alias("icao24bit_lower_limit"),
        F.col("upper_limit").alias("icao24bit_upper_limit"),
        F.explode(F.sequence(F.floor(F.col("lower_limit") / ADDRESS_BIN), F.floor(F.col("upper_limit") / ADDRESS_BIN)))
        .alias("_bin"))
    keyed = devices.withColumn("_bin", F.floor(F.col(col) / ADDRESS_BIN))
    cond = (keyed["_bin"] == binned["_bin"]) & (F.col(col) >= F.col("icao24bit_lower_limit")) \
        & (F.col(col) <= F.col("icao24bit_upper_limit"))
    return keyed.join(binned, cond, "left").drop("_bin")


def ddb_aircraft_types(model_type: str = "model_type", model: str = "model") -> Column:
    """Aircraft types a registry model type (and, for types 2 and 6, model name) allows."""
    mt, m = F.col(model_type), F.col(model)

    def arr(*v: int) -> Column:
        return F.array(*[F.lit(x) for x in v])

    return (
        F.when(mt == 1, arr(1, 2))
        .when((mt == 2) & (m == "Towplane"), arr(2))
        .when(mt == 2, arr(2, 8, 9))
        .when(mt == 3, arr(2, 8))
        .when(mt == 4, arr(3))
        .when(mt == 5, arr(13))
        .when((mt == 6) & (m == "HangGlider"), arr(6))
        .when((mt == 6) & (m == "Paraglider"), arr(7))
        .when((mt == 6) & (m == "UFO"), arr(10))
        .when((mt == 6) & (m == "Balloon"), arr(11))
        .when((mt == 6) & (m == "Ground Station"), arr(14, 15))
        .when((mt == 6) & (m == "Unknown"), arr(0))
    )


VERDICTS_SQL = [
    f"""CASE WHEN registration IS NOT NULL AND NOT registration RLIKE '{REGISTRATION_SHAPE}' THEN 'ERROR'
        WHEN registration_regex IS NULL THEN 'WARNING' ELSE 'OK' END AS check_registration_valid""",
    """CASE WHEN registration_iso2 IS NULL OR icao24bit_iso2 IS NULL THEN ''
        WHEN registration_iso2 = icao24bit_iso2 THEN 'OK' ELSE 'ERROR' END AS check_registration_icao24bit_iso2""",
    """CASE WHEN ddb_aircraft_types IS NULL OR registration_aircraft_types IS NULL THEN ''
        WHEN arrays_overlap(ddb_aircraft_types, CAST(registration_aircraft_types AS ARRAY<INT>)) THEN 'OK'
        WHEN CAST(registration_aircraft_types AS ARRAY<INT>) = array(0) THEN 'GENERIC'
        ELSE 'ERROR' END AS check_ddb_registration_aircraft_type""",
]


DEVICE_COLUMNS = ["address", "address_type", "model", "model_type", "registration", "cn", "is_notrack", "is_noident"]


def device_registry_joined(devices: DataFrame, rules: DataFrame, blocks: DataFrame) -> DataFrame:
    """Typed devices enriched with the addresses sharing their registration, the matched rule and
    address block, the allowed aircraft types and the three registry verdicts."""
    shared = (devices.filter(F.col("registration").isNotNull()).groupBy("registration")
              .agg(F.sort_array(F.collect_list("address")).alias("registration_addresses")))
    base = devices.select(*DEVICE_COLUMNS).join(shared, "registration", "left")
    base = match_address_block(match_registration_rule(base, rules), blocks)
    base = base.withColumn("ddb_aircraft_types", ddb_aircraft_types())
    return base.selectExpr(*DEVICE_COLUMNS, "registration_addresses", "registration_iso2",
                           "registration_aircraft_types", "icao24bit_iso2", "ddb_aircraft_types", *VERDICTS_SQL,
                           "registration_regex", "registration_description")


def check_registry(joined: DataFrame) -> DataFrame:
    """The three registry verdicts per device: registration shape, rule country against block country,
    and registry aircraft types against the rule's."""
    return joined.selectExpr("address", "registration_iso2", "icao24bit_iso2", "check_registration_valid",
                             "check_registration_icao24bit_iso2", "check_ddb_registration_aircraft_type")


def all_registrations(devices: DataFrame, aircraft: DataFrame, pilots: DataFrame, hexfile: DataFrame) -> DataFrame:
    """Distinct union of the four registries as (source, address, registration, cn, model)."""
    null_s = F.lit(None).cast("string")
    parts = [
        devices.select(F.lit("DDB").alias("source"), "address", "registration", "cn", "model"),
        aircraft.select(F.lit("OpenSky").alias("source"), "address", "registration", null_s.alias("cn"), "model"),
        pilots.select(F.lit("WeGlide").alias("source"), "address", "registration", "cn", "model"),
        hexfile.select(F.lit("Flarmnet").alias("source"), "address", "registration",
                       F.when(F.col("cn") != "", F.col("cn")).alias("cn"), "model"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def _first_present_sql(*cols: str) -> str:
    cases = " ".join(f"WHEN {c} IS NOT NULL AND {c} != '' THEN {c}" for c in cols)
    return f"CASE {cases} ELSE '' END"


def with_registries(senders: DataFrame, joined: DataFrame, aircraft: DataFrame, pilots: DataFrame,
                    hexfile: DataFrame) -> DataFrame:
    """Senders left-joined on address to the four registries (at most one row each), with prefixed columns."""
    dj = joined.selectExpr(*[f"{c} AS ddb_{c}" if c in DEVICE_COLUMNS else c for c in joined.columns])
    hx = hexfile.groupBy("address").agg(F.expr(
        "min(named_struct('registration', registration, 'cn', cn, 'model', model, 'radio', radio)) AS _f"))
    return (
        senders.join(dj, senders["address"] == dj["ddb_address"], "left")
        .join(aircraft.selectExpr("address", "registration AS opensky_registration",
                                  "manufacturer AS opensky_manufacturer", "model AS opensky_model"), "address", "left")
        .join(pilots.selectExpr("address", "registration AS weglide_registration", "cn AS weglide_cn",
                                "model AS weglide_model", "until AS weglide_until", "pilot AS weglide_pilot"),
              "address", "left")
        .join(hx.selectExpr("address", "_f.registration AS flarmnet_registration", "_f.cn AS flarmnet_cn",
                            "_f.model AS flarmnet_model", "_f.radio AS flarmnet_radio"), "address", "left")
    )


IDENTITY_SQL = [
    f"{_first_present_sql('ddb_registration', 'opensky_registration', 'weglide_registration', 'flarmnet_registration')}"
    " AS registration",
    f"{_first_present_sql('ddb_cn', 'weglide_cn', 'flarmnet_cn')} AS cn",
    f"{_first_present_sql('ddb_model', 'opensky_model', 'weglide_model', 'flarmnet_model')} AS model",
    "coalesce(registration_iso2, icao24bit_iso2, '') AS iso2",
]


def resolve_identity(enriched: DataFrame) -> DataFrame:
    """Registration, cn and model from the registries in priority order; country from rule, else block."""
    return enriched.selectExpr("src_call", "address", *IDENTITY_SQL)


PRIVACY_SQL = f"""CASE WHEN coalesce(is_stealth, false) THEN 'FLARM:STEALTH'
    WHEN coalesce(is_notrack, false) THEN 'FLARM:NOTRACK'
    WHEN ddb_is_noident IS NULL THEN 'DDB:UNKNOWN'
    WHEN ddb_is_noident THEN 'DDB:NOIDENT'
    WHEN ddb_is_notrack THEN 'DDB:NOTRACK'
    WHEN ddb_registration RLIKE '{MASKED_REGISTRATION}' OR startswith(ddb_registration, 'X-') THEN 'REG:NOIDENT'
    WHEN ddb_registration IS NULL AND ddb_model_type IN (1, 2, 3, 4) THEN 'REG:NOIDENT'
    ELSE 'OK' END"""


def privacy_class() -> Column:
    return F.expr(PRIVACY_SQL)


def classify_privacy(senders: DataFrame, devices: DataFrame) -> DataFrame:
    """Privacy class per sender, first match wins (see :func:`privacy_class`)."""
    dd = devices.selectExpr(*[f"{c} AS ddb_{c}" for c in DEVICE_COLUMNS])
    return (senders.join(dd, senders["address"] == dd["ddb_address"], "left")
            .selectExpr("src_call", "address", f"{PRIVACY_SQL} AS privacy"))


def _agreement_sql(other: str) -> str:
    return (f"CASE WHEN {other} IS NULL OR {other} = '' THEN '' "
            f"WHEN ddb_registration IS NULL OR ddb_registration = '' THEN 'WARNING' "
            f"WHEN ddb_registration = {other} THEN 'OK' ELSE 'ERROR' END")


def _types_check_sql(arr: str) -> str:
    a = f"CAST({arr} AS ARRAY<INT>)"
    return (f"CASE WHEN aircraft_type IS NULL OR {arr} IS NULL THEN '' "
            f"WHEN array_contains({a}, CAST(aircraft_type AS INT)) THEN 'OK' "
            f"WHEN {a} = array(0) THEN 'GENERIC' ELSE 'ERROR' END")


def sender_verdicts_sql(as_of_date: str) -> list[str]:
    """The ten plausibility verdicts of a sender joined to registries, firmware and duplicates."""
    days_left = f"datediff(flarm_expiry_date, {as_of_date})"
    return [
        f"{_types_check_sql('ddb_aircraft_types')} AS check_sender_ddb_aircraft_type",
        f"{_types_check_sql('registration_aircraft_types')} AS check_sender_registration_aircraft_type",
        "CASE WHEN address_type IS NULL THEN '' WHEN ddb_address_type IS NULL THEN 'UNKNOWN' "
        "WHEN address_type != ddb_address_type THEN 'ERROR' ELSE 'OK' END AS check_sender_ddb_address_type",
        "CASE WHEN _duplicate THEN 'ERROR' ELSE 'OK' END AS check_sender_duplicate",
        "CASE WHEN software_version IS NULL THEN '' WHEN flarm_expiry_date IS NULL THEN 'ERROR' ELSE 'OK' END"
        " AS check_sender_software_version_plausible",
        f"CASE WHEN flarm_expiry_date IS NULL THEN '' WHEN {days_left} > 90 THEN 'OK' WHEN {days_left} > 1 "
        "THEN 'WARNING' ELSE 'ERROR' END AS check_sender_expiry_date",
        "CASE WHEN size(registration_addresses) = 1 THEN 'OK' ELSE 'ERROR' END AS check_ddb_registration",
        f"{_agreement_sql('opensky_registration')} AS check_ddb_opensky_registration",
        f"{_agreement_sql('weglide_registration')} AS check_ddb_weglide_registration",
        f"{_agreement_sql('flarmnet_registration')} AS check_ddb_flarmnet_registration",
    ]
