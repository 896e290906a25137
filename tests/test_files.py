"""Raw file readers feeding the loaders."""

import json

from beaconlake.sources import files, loaders


def test_csv_with_doubled_quotes_and_empty_fields(spark, tmp_path):
    path = tmp_path / "ddb.csv"
    # Made-up registry rows for the test.
    path.write_text('device_id,device_type,aircraft_model,registration,cn,tracked,identified,aircraft_type\n'
                    '"0000AA","F","Say ""Hi"" 2","D-1234","","Y","Y","1"\n')
    raw = files.read_raw_csv(spark, str(path))
    row = loaders.load_device_registry(raw).collect()[0]
    assert row["model"] == 'Say "Hi" 2' and row["cn"] == "" and row["address"] == 0xAA


def test_json_array_of_pilot_devices(spark, tmp_path):
    path = tmp_path / "pilots.json"
    # Made-up pilot records for the test.
    path.write_text(json.dumps([{"id": "00aa01", "name": "D-KXYZ", "competition_id": "XY",
                                 "aircraft": {"id": 1, "name": "LS4", "kind": "GL"}, "until": "2026-07-01T00:00:00Z",
                                 "account": {"id": 7, "name": "Jörg Ünal"}}]))
    row = loaders.load_pilot_devices(files.read_raw_json(spark, str(path))).collect()[0]
    assert row["address"] == 0xAA01 and row["pilot"] == "Jörg Ünal" and row["model"] == "LS4"


def test_geojson_polygons_to_parts(spark, tmp_path):
    square = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]]]
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"iso_a2_eh": "NA"}, "geometry": {"type": "Polygon", "coordinates": square}},
        {"type": "Feature", "properties": {"iso_a2_eh": "QQ"},
         "geometry": {"type": "MultiPolygon", "coordinates": [square, [[[10, 10], [11, 10], [11, 11], [10, 10]]]]}}]}
    path = tmp_path / "c.geojson"
    path.write_text(json.dumps(doc))
    parts = loaders.load_country_shapes(files.read_geojson_polygons(spark, str(path), "iso_a2_eh"))
    got = sorted((r["iso_a2_eh"], r["part"], r["lon_max"]) for r in parts.collect())
    assert got == [("NA", 0, 4.0), ("QQ", 0, 4.0), ("QQ", 1, 11.0)]
