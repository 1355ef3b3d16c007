"""Repair and language backfill report what they change, change nothing else, and are done after one run."""

import json
import os

from streamlens.operators import documents
from streamlens.plans import batch, upkeep
from streamlens.sinks.documents import DocumentIndex


def values(cells):
    return {(r.row_key, r.family, r.qualifier): r.cell_value for r in cells.collect()}


def test_repair_brings_the_table_to_the_merged_state(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    table, posts = upkeep.stored_table(spark, tables, f"{tmp_path}/keyed"), batch.post_frame(spark, tables)
    before, expected = values(table.current()), values(batch.post_cells(spark, tables))
    stored_posts = {key[0] for key in expected if key in before}
    want = set()
    for key, value in expected.items():
        if before.get(key) != value:
            problem = "other_value" if key in before else "lost_cell" if key[0] in stored_posts else "lost_post"
            want.add((*key, problem, before.get(key), value))
    assert want and set(map(tuple, upkeep.repair_cells(table, posts).collect())) == want
    assert values(table.current()) == values(batch.keyed_upsert(spark, tables)) == before | expected
    assert upkeep.repair_cells(table, posts).count() == 0
    assert values(table.current()) == before | expected


def test_missing_languages_are_filled_once(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    model = batch.profile_model(spark, tables)
    table, index = upkeep.stored_table(spark, tables, f"{tmp_path}/keyed"), DocumentIndex(spark, f"{tmp_path}/index")
    index.write_batch(documents.rows_to_documents(documents.cell_rows(table.current())), 0, "stored")
    before = values(table.current())
    changed = {r.row_key: (r.old_language, r.language) for r in upkeep.fill_languages(table, index, model).collect()}
    assert changed and all(old in (None, "", "und") and new not in (None, "", "und") for old, new in changed.values())
    assert all(before.get((key, "prof_details", "language")) == old for key, (old, _) in changed.items())
    after = {(key, "prof_details", "language"): new for key, (_, new) in changed.items()}
    assert values(table.current()) == before | after
    assert upkeep.fill_languages(table, index, model).count() == 0
    assert values(table.current()) == before | after
    want = documents.rows_to_documents(documents.cell_rows(table.current())).collect()
    assert {r.doc_id: json.loads(r.json) for r in index.read().collect()} == {r.doc_id: json.loads(r.json) for r in want}
