"""Side outputs: contact TSV lines, clean and quarantined profiles, change-log dead letters."""

from __future__ import annotations

import os

import pytest

from tessera.plans import cdc as D
from tessera.plans import cookbook as C
from tessera.sources.tables import read_table
from tests.oracle import duckdb_result


def test_contacts_as_quoted_tsv(spark, sf01):
    merged = C.merge_contacts(read_table(spark, sf01, "contact_lines"))
    lines = [r.value for r in C.merged_contacts_as_tsv(merged).collect()]
    assert len(lines) == merged.count()
    assert all(len(v.split("\t")) == 4 and all(f.startswith('"') and f.endswith('"') for f in v.split("\t")) for v in lines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_split_into_clean_and_quarantine(spark, data_dir, folder):
    people = read_table(spark, os.path.join(data_dir, folder), "people")
    clean, quarantine = D.split_valid_profiles(people)
    assert clean.count() + quarantine.count() == people.count()
    assert quarantine.where("size(errors) = 0").count() == 0
    assert set(clean.columns) == set(people.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_letters_hold_every_bad_message(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    changes, dead = D.decode_changes(read_table(spark, path, "cdc_messages"))
    total = duckdb_result(path, """SELECT count(*) AS n FROM (SELECT DISTINCT ON (topic, partition, "offset") *
        FROM cdc_messages) WHERE value IS NOT NULL""")["n"][0]
    assert changes.count() + dead.count() == total
    assert dead.where("error IS NULL OR value IS NULL").count() == 0
