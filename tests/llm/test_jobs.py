"""Test the report jobs and the pipeline on a stored corpus."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from backtrail.llm import jobs, sql
from backtrail.llm.fingerprints import compute_fingerprints
from backtrail.sources.scratch import stage
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import plain
from tests.llm.samples import generate_prose

EXPECTED_SQL_BY_JOB = {
    jobs.near_duplicate_components: sql.NEAR_DUPLICATE_COMPONENTS,
    jobs.embedding_clusters: sql.EMBEDDING_CLUSTERS,
    jobs.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
}
REPORT_JOBS = (
    *EXPECTED_SQL_BY_JOB,
    jobs.predicted_languages,
    jobs.toxicity_scores,
    jobs.quality_verdicts,
    jobs.personal_data_spans,
    jobs.packed_pieces,
    jobs.bpe_round_trip,
    jobs.license_findings,
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir):
    """Return documents keyed by ID, merged with their labels where available."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    docs_by_id = {row["doc_id"]: row for row in rows}
    for labels in pq.read_table(f"{data_dir}/labels.parquet").to_pylist():
        docs_by_id[labels["doc_id"]] |= labels
    return docs_by_id


@pytest.fixture(scope="module")
def report(spark, data_dir):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            j: pool.submit(lambda job: job(spark, data_dir).collect(), j)
            for j in REPORT_JOBS
        }
        yield lambda job: futures[job].result()


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_reports_match_reference_sql(report, data_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(EXPECTED_SQL_BY_JOB[job])
        actual = (tuple(row[name] for name in expected.columns) for row in report(job))
        assert sort_rows(actual) == sort_rows(expected.fetchall())


def test_held_out_languages(report, docs):
    rows = report(jobs.predicted_languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([r.lang_pred == docs[r.doc_id]["lang"] for r in rows if r.held_out])
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.02


def test_held_out_toxicity(report, docs):
    held_out = [row for row in report(jobs.toxicity_scores) if row.held_out]
    predictions = [(row.predicted, docs[row.doc_id].get("toxic")) for row in held_out]
    clean, toxic = (
        [predicted for predicted, label in predictions if label == n] for n in (0, 1)
    )
    assert np.mean(clean) < 0.02 and np.mean(toxic) > 0.7


def test_held_out_labels_do_not_affect_scores(spark, report, data_dir, tmp_path):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    for row in labels:
        row["toxic"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores = collect_sorted_rows(jobs.toxicity_scores(spark, str(tmp_path)))
    assert scores == sorted(report(jobs.toxicity_scores))


def test_quality_verdicts_match_labels(report, docs):
    labelled_rows = [
        (row, docs[row.doc_id].get("quality")) for row in report(jobs.quality_verdicts)
    ]
    correct = [
        r.kept == label
        for r, label in labelled_rows
        if label is not None and not r.base_failed
    ]
    assert np.mean(correct) > 0.99


def test_report_checksums_match_reference(report, docs, byte_tokenizer):
    for row in report(jobs.personal_data_spans):
        expected_spans = ",".join(
            f"{k}:{a}:{b}"
            for k, a, b in plain.reference_pii_spans(docs[row.doc_id]["text"])
        )
        assert row.base_sha256 == sha256(expected_spans) and row.spans.startswith(
            expected_spans
        )
        assert row.n_phone == expected_spans.count("phone")
    for row in report(jobs.packed_pieces)[::9]:
        ids = np.array([*byte_tokenizer.encode(docs[row.doc_id]["text"]).ids, 2], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
    tokenizer = jobs.load_tokenizer(jobs.WORD_END_TOKENIZER)
    for row in report(jobs.bpe_round_trip):
        ids = tokenizer.encode(docs[row.doc_id]["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))


def test_license_detection_matches_presence_of_notice(report, docs):
    for row in report(jobs.license_findings):
        text = docs[row.doc_id]["text"].lower()
        assert bool(row.licenses) == ("license" in text or "rights reserved" in text)


def test_pii_license_and_fingerprint_plans_have_no_python_udfs(spark, corpus, data_dir):
    dfs = (
        job(spark, data_dir)
        for job in (jobs.personal_data_spans, jobs.license_findings)
    )
    for df in (*dfs, compute_fingerprints(corpus(["text"]))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(name in plan for name in ("Python", "Arrow", "Pandas"))


def test_each_pipeline_stage_produces_expected_output(
    spark, corpus, docs, data_dir, byte_tokenizer
):
    def get_texts_by_label(quality, toxic):
        matching = (
            d
            for d in docs.values()
            if (d.get("quality"), d.get("toxic")) == (quality, toxic)
        )
        texts = (
            doc["text"]
            for doc in matching
            if doc["lang"] == "en" and doc["n_chars"] > 2000
        )
        return [
            text for text in dict.fromkeys(texts) if not any(map(str.isdigit, text))
        ]

    (clean_a, clean_b, *_), (toxic, *_), (low_quality, *_) = (
        get_texts_by_label(1, 0),
        get_texts_by_label(1, 1),
        get_texts_by_label(0, 0),
    )
    # The email address is fictitious.
    texts = [
        clean_a,
        clean_a,
        f"{clean_a} more",
        toxic,
        low_quality,
        f"{clean_b} to jo@example.org",
        None,
        "",
        clean_b,
    ]
    ids = [1, 1, 2, 3, 4, 5, 6, 7, None]
    df = corpus(
        texts,
        ids,
        n_chars=0,
        lang="en",
        score="own",
        kept="own",
        spans="own",
        row="own",
    )
    input_dtypes, ids_by_stage = df.dtypes, []
    for _, step in corpus_pipeline.STAGES[:-1]:
        df = stage(step(spark, df, data_dir))
        ids_by_stage.append([n for (n,) in collect_sorted_rows(df, "doc_id")])
        assert df.dtypes == input_dtypes
    assert ids_by_stage == [
        [None, 1, 1, 2, 4, 5, 6, 7],
        [None, 1, 1, 2, 5],
        [1, 5],
        [1, 5],
    ]
    redacted = f"{clean_b} to [EMAIL]"
    assert collect_sorted_rows(df, "n_chars", "text") == [
        (0, clean_a),
        (len(redacted), redacted),
    ]

    pieces = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, df, data_dir), "doc_id", "piece", "ids"
    )
    packed = np.frombuffer(b"".join(ids for *_, ids in pieces), "<u4").tolist()
    assert packed == [
        *byte_tokenizer.encode(clean_a).ids,
        2,
        *byte_tokenizer.encode(redacted).ids,
        2,
    ]


def test_downstream_stages_handle_null_empty_and_long_texts(spark, corpus, data_dir):
    df = corpus([None, "", generate_prose(60_000, 1)], n_chars=0)
    input_rows = collect_sorted_rows(df)
    for _, step in corpus_pipeline.STAGES[2:-1]:
        df = stage(step(spark, df, data_dir))
    assert collect_sorted_rows(df) == input_rows
    pieces = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, df, data_dir), "doc_id", "length"
    )
    assert pieces[:2] == [(0, 1), (1, 1)] and pieces[-1] == (2, 1024)


def test_pipeline_handles_empty_corpus(spark, data_dir, tmp_path):
    for table in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{data_dir}/{table}")[:0], tmp_path / table)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
