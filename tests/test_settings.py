"""Depot settings from JSON files: one object or an array, filtered by key=value.

The settings below are made up for the test.
"""

import json

from bolla.operators.roster import depot_coords, load_roster
from bolla.sources.settings import read_settings

ONE = {
    "departure_coords": [11.9, 44.3],
    "members": [{"vehicle": "AB123CD", "driver": "MARIO"}, {"vehicle": None, "driver": "PIETRO"},
                {"vehicle": None, "driver": None}],
    "backup_dir": None,
}


def test_single_object_file(spark, tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(json.dumps(ONE, indent=2), encoding="utf-8")
    settings = read_settings(spark, str(path))
    roster = [tuple(r) for r in load_roster(settings, None).orderBy("position").collect()]
    assert roster == [(0, "AB123CD", "MARIO"), (1, None, "PIETRO"), (2, None, None)]
    assert tuple(depot_coords(settings, None).first()) == (11.9, 44.3)


def test_array_file_filtered_by_name(spark, tmp_path):
    path = tmp_path / "settings.json"
    objects = [dict(ONE, config_name="old", departure_coords=[1.0, 2.0]), dict(ONE, config_name="main")]
    path.write_text(json.dumps(objects), encoding="utf-8")
    assert read_settings(spark, str(path)).count() == 2
    main = read_settings(spark, str(path), config_name="main")
    assert [tuple(r) for r in depot_coords(main, "main").collect()] == [(11.9, 44.3)]
    # A condition whose value is None keeps every object.
    assert read_settings(spark, str(path), config_name=None).count() == 2
