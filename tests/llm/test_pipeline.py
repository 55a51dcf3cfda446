import random
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    make_arrow_table,
    documents,
    random_words,
)

EXTRA_COLUMNS = ("score", "n_hit", "document", "row", "copies", "bucket")


def write_corpus(data_dir, rows, benchmark_items):
    docs = make_arrow_table(DOCUMENTS_SCHEMA, rows)
    docs = docs.append_column("n_chars", pc.utf8_length(docs["text"]).cast("int64"))
    for name in EXTRA_COLUMNS:
        docs = docs.append_column(name, docs["source"])
    pq.write_table(docs, data_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table(BENCHMARK_SCHEMA, benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_applies_all_stages_and_skips_them_on_rerun(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    benchmark_text = " ".join(random_words(rng, 30))
    clean_rows = [
        (n, " ".join(random_words(rng, rng.randint(80, 120))), "aa", f"s{n % 3}")
        for n in range(90)
    ]
    clean_rows += [(90, " ".join(random_words(rng, 30_000)), None, None)]
    dirty_rows = [
        (100, None, None, "s0"),
        (101, "", "aa", "s0"),
        (102, "12 34 ?", "aa", "s0"),
        (103, clean_rows[3][1], "aa", "s1"),
        (104, clean_rows[4][1] + " ba", "aa", "s1"),
        clean_rows[5],
        (105, f"Ba ce: {benchmark_text.upper()}. Di fo", "aa", "s0"),
        (106, benchmark_text[: benchmark_text.index(" ", 120)], "aa", "s0"),
    ]
    data_dir = write_corpus(tmp_path, clean_rows + dirty_rows, [(1, benchmark_text)])

    sharded_rows = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()

    stage_dirs = [
        next(tmp_path.glob(f"out/{name}/*")) for name, _ in corpus_pipeline.STAGES
    ]
    stage_dfs = [spark.read.parquet(str(stage_dir)) for stage_dir in stage_dirs]
    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert all(
        df.columns == [*DOCUMENTS_SCHEMA.names, "n_chars", *EXTRA_COLUMNS]
        for df in stage_dfs[:-1]
    )
    assert ids_by_stage[0] == sorted([*range(91), 5, 103, 104, 105, 106])
    assert ids_by_stage[1] == [*range(91), 105, 106]
    decontaminated = {
        row.doc_id: (row.text, row.n_chars) for row in stage_dfs[2].collect()
    }
    assert decontaminated == {
        n: (t, len(t)) for n, t, *_ in [*clean_rows, (105, "Ba ce: . Di fo")]
    }
    assert (
        set(Counter(ids_by_stage[3]).values()) == {1, 2}
        and ids_by_stage[4] == ids_by_stage[3]
    )
    assert len({(row.shard, row.slot) for row in sharded_rows}) == len(sharded_rows)
    assert all(
        row[name] == row.source for row in sharded_rows for name in EXTRA_COLUMNS
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert (
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
        == sharded_rows
    )
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, data_dir + "/", str(tmp_path / "out"))


def test_drops_near_duplicates_at_80_percent_similarity(spark):
    words = [f"w{n}" for n in range(104)]
    # The first text has 100 shingles; the other two are subsets with 80 and 79 of them.
    docs = documents(spark, enumerate(map(" ".join, (words, words[:84], words[21:]))))

    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs, "")

    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
