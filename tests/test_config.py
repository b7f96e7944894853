from math import inf, nan

import pytest

from medley.config import (
    Arm,
    Blend,
    ConfigurationError,
    Experiment,
    Model,
    Product,
    validate_products,
)
from medley.plans.inputs import validate_configuration
from medley.sources import tables
from medley.sources.workspace import load
from tests.made_up import make_minimal_tables

SONG_MODEL = Model(1, "near_songid")
ALBUM_MODEL = Model(2, "near_albumid")
PRODUCT = Product("mix", "song", "mix_songid", "41")


@pytest.mark.parametrize(
    ("template", "prefix"),
    [
        ("rel_song_songid", "rel_song_"),
        ("id_mix_id", "id_mix_"),
        ("songid", ""),
        ("rel_", "rel_"),
    ],
)
def test_key_prefix_strips_only_last_template_segment(template, prefix):
    assert Product("p", "song", template).key_prefix == prefix


def test_entity_class_mismatch_excludes_model_but_counts_its_weight():
    blend = Blend.of(PRODUCT, (SONG_MODEL, 1), (ALBUM_MODEL, 3))
    assert (blend.model_ids, blend.total_weight) == ([1], 4)
    assert validate_products([blend], [SONG_MODEL, ALBUM_MODEL]) == [
        ("product", "mix", "class_mismatch")
    ]


@pytest.mark.parametrize("weight", [-1, nan, inf])
def test_invalid_weight_disables_entire_blend(weight):
    blend = Blend.of(PRODUCT, (SONG_MODEL, 1), (SONG_MODEL, weight))
    assert (blend.faults, blend.contributing) == (["bad_weight"], [])


@pytest.mark.parametrize(
    "rate", [None, "", "half", " 5", "5\n", "-5", "5.0", "５", "1234567890"]
)
def test_rate_must_be_one_to_nine_ascii_digits(rate):
    experiment = Experiment("radio", (Arm(0, "50", PRODUCT), Arm(1, rate, PRODUCT)))
    assert experiment.faults == ["bad_rate"]


def test_strict_validation_accepts_valid_configuration(spark, make_tables):
    assert validate_configuration(
        spark, make_tables(**make_minimal_tables()), strict=True
    ).isEmpty()


def test_strict_validation_writes_report_before_raising(spark, messy_dir, out_dir):
    with pytest.raises(
        ConfigurationError, match="negative: bad_weight.*singers: no_scores"
    ):
        validate_configuration(spark, messy_dir, out_dir=out_dir, strict=True)
    report = load(spark, f"{out_dir}/problems").collect()
    assert ("experiment", "typo", "unknown_product") in report


def test_rejects_configuration_too_large_to_broadcast(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(tables, "MAX_CONFIGURATION_ROWS", 3)
    with pytest.raises(ConfigurationError, match="more than 3 rows"):
        validate_configuration(spark, messy_dir)
