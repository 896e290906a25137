"""Registry matching, verdicts and display labels on hand-built rows."""
from beaconlake.operators import registry, rollups
from beaconlake.sources import loaders
from tests.rows import fix, positions


def test_radial_sectors_round_half_to_even(spark):
    rows = [fix("FLR0B0B0B", i, 50, 10.0, 48.0, address=1, plausibility=0, bearing=b, distance=1000.0,
                normalized_quality=10.0, course=c)
            for i, (b, c) in enumerate([(14.5, 0), (15.5, 0), (359.6, 350), (165.0, None)])]
    df = positions(spark, rows)
    radial = sorted(r["sector"] for r in rollups.radial_15m(df).collect())
    # 14.5 rounds to 14 -> sector 180; 15.5 to 16 -> 210; 359.6 to 360 -> 180; 165 -> 0.
    assert radial == [0, 180, 210]
    # Relative to the course: 14 + 15 -> 0, 16 + 15 -> 30, 360 + 15 - 350 -> 0, NULL course -> NULL.
    rel = sorted((r["sector"] is None, r["sector"]) for r in rollups.relative_bearing_15m(df).collect())
    assert rel == [(False, 0), (False, 30), (True, None)]


def test_rule_match_is_whole_string_and_blocks_inclusive(spark):
    raw = spark.createDataFrame([("0000AA", "F", "Glider", "QM-ABC", "1", "Y", "Y", "1"),
                                 ("0000ab", "F", "Glider", "xQM-ABC", "2", "Y", "Y", "1"),
                                 ("0000FF", "I", "Towplane", None, "3", "N", "N", "2"),
                                 ("000100", "o", "Unknown", "QM-ABCD", "4", "Y", "N", "6")],
                                "device_id string, device_type string, aircraft_model string, registration string, "
                                "cn string, tracked string, identified string, aircraft_type string")
    devices = loaders.load_device_registry(raw)
    rules = spark.createDataFrame([("QM", r"QM\-[A-Z]{3}", "three letters", [1, 2])],
                                  "iso2 string, regex string, description string, aircraft_types array<smallint>")
    blocks = spark.createDataFrame([("QM", 0xAA, 0xFF)], "iso2 string, lower_limit int, upper_limit int")
    out = {r["address"]: r for r in registry.device_registry_joined(devices, rules, blocks).collect()}
    assert out[0xAA]["registration_iso2"] == "QM" and out[0xAB]["registration_iso2"] is None
    assert out[0xAA]["icao24bit_iso2"] == "QM" and out[0xFF]["icao24bit_iso2"] == "QM"
    assert out[0x100]["icao24bit_iso2"] is None and out[0x100]["address_type"] is None
    assert out[0xAA]["check_registration_valid"] == "OK"
    assert out[0xAB]["check_registration_valid"] == "WARNING"
    assert out[0xFF]["check_registration_valid"] == "WARNING" and out[0xFF]["registration_addresses"] is None
    assert out[0xAA]["check_registration_icao24bit_iso2"] == "OK"
    assert out[0xAA]["check_ddb_registration_aircraft_type"] == "OK"
    assert out[0xFF]["is_notrack"] and out[0xFF]["is_noident"]
    assert out[0x100]["ddb_aircraft_types"] == [0]


def test_privacy_order(spark):
    senders = spark.createDataFrame([("S1", 1, True, True), ("S2", 2, False, True), ("S3", 3, False, False),
                                     ("S4", 4, False, False), ("S5", 5, None, None)],
                                    "src_call string, address int, is_stealth boolean, is_notrack boolean")
    devices = spark.createDataFrame([(3, 1, "m", 1, "D-XABC", "", False, False),
                                     (4, 1, "m", 1, None, "", False, False),
                                     (5, 1, "m", 5, "X-1", "", True, False)],
                                    "address int, address_type smallint, model string, model_type smallint, "
                                    "registration string, cn string, is_notrack boolean, is_noident boolean")
    got = {r["src_call"]: r["privacy"] for r in registry.classify_privacy(senders, devices).collect()}
    assert got == {"S1": "FLARM:STEALTH", "S2": "FLARM:NOTRACK", "S3": "REG:NOIDENT", "S4": "REG:NOIDENT",
                   "S5": "DDB:NOTRACK"}


def test_hex_registry_latin1(spark):
    text = "".join(f"{ord(c):02X}" for c in ("ABC123" + "Müller".ljust(21) + "Feld".ljust(21) + "LS4".ljust(21)
                                              + "D-1234 " + "XY " + "123.450")).ljust(172, "2")
    lines = spark.createDataFrame([(text,), (text,), ("00",), ("",)], "line string")
    out = loaders.load_hex_registry(lines).collect()
    assert len(out) == 1 and out[0]["owner"] == "Müller" and out[0]["address"] == 0xABC123
    assert out[0]["registration"] == "D-1234" and out[0]["cn"] == "XY" and out[0]["radio"] == "123.450"


def test_registration_ending_in_a_line_break_matches_no_rule(spark):
    devices = spark.createDataFrame([("D-1234",), ("D-1234\n",), (" D-1234",)], "registration string")
    rules = spark.createDataFrame([("DE", r"D\-[0-9]{4}", [1], "")], "iso2 string, regex string, aircraft_types array<int>, description string")
    got = {r.registration: r.registration_iso2 for r in registry.match_registration_rule(devices, rules).collect()}
    assert got == {"D-1234": "DE", "D-1234\n": None, " D-1234": None}
