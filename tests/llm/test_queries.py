"""Compare each job's audit rows on the sample tables with the reference implementations."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from milkrun.llm import queries
from tests.llm.test_decontamination import reference_contamination
from tests.llm.test_near_duplicates import reference_components
from tests.llm.test_pii import REFERENCE_DETECTORS, reference_pii_spans
from tests.llm.test_quality import reference_metrics
from tests.llm.test_repeats import reference_repeat_removal
from tests.rows import collect_sorted_tuples


def sha256(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def read_id_value_pairs(column, data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return sorted(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def quality(docs, _):
    return [(doc_id, *reference_metrics(text)) for doc_id, text in docs]


def personal_data(docs, _):
    for doc_id, text in docs:
        spans = reference_pii_spans(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        yield doc_id, *(kind_counts[kind] for kind in REFERENCE_DETECTORS), sha256(
            "%s:%d:%d" % s for s in spans
        )


def pages(_, data_dir):
    for page_id, html in read_id_value_pairs("html", data_dir, "pages"):
        payload = (html or "").encode()
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest()


def passages(docs, _):
    for doc_id, n_bytes, spans, kept_bytes in reference_repeat_removal(docs, 50):
        yield doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), hashlib.sha256(
            kept_bytes
        ).hexdigest()


def components(docs, _):
    return reference_components(docs, 85)


def sizes(docs, _):
    return [(doc_id, reference_metrics(text)[0]) for doc_id, text in docs]


def contamination(docs, data_dir):
    items = read_id_value_pairs("text", data_dir, "benchmark")
    for doc_id, text in docs:
        n_words, n_hit, item_ids, _ = reference_contamination(text, items, 10, 1.0)
        yield doc_id, n_words, n_hit, len(item_ids), sha256(item_ids), n_hit > 0


def checksums(docs, _):
    for doc_id, text in docs:
        yield doc_id, len((text or "").encode()) + 1, zlib.crc32(
            (text or "").encode()
        ), "rows"


LEADING_COLUMNS = {
    queries.quality_verdicts: quality,
    queries.personal_data_spans: personal_data,
    queries.archived_pages: pages,
    queries.repeated_passages: passages,
    queries.near_duplicate_components: components,
    queries.source_mix: sizes,
    queries.benchmark_contamination: contamination,
    queries.shuffled_shards: checksums,
}


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_job_output_matches_reference(spark, small_dir, job):
    expected = list(
        LEADING_COLUMNS[job](
            read_id_value_pairs("text", small_dir, "documents"), small_dir
        )
    )

    actual = collect_sorted_tuples(job(spark, small_dir))

    assert [row[: len(expected[0])] for row in actual] == expected
