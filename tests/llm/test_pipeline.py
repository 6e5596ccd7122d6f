import corpus_pipeline
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df, rows_of
from trophylake.llm.frames import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, docs, labels, benchmark):
    rows = [
        (doc_id, text, None, f"s{len(text) % 2}" if text else None, len(text or ""))
        for doc_id, text in docs
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, SCHEMA, rows), "score", "removed_lines", "doc"
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 300) for doc_id in range(40)} | {
        None: generate_text("no id", 300),
        40: generate_text("long", 40_000),
    }
    low_quality = {
        doc_id: generate_text(doc_id, 200).upper().replace(" ", "$$$ ")
        for doc_id in range(100, 120)
    } | {120: None, 121: ""}
    benchmark_text = generate_text("item", 30)
    unique_text = generate_text("own", 200)
    injected = {
        200: clean[1],
        201: f"{unique_text}\n{clean[2]}",
        202: f"{clean[3]} too",
        203: f"{generate_text('host', 200)} {benchmark_text}",
    }
    labels = [
        *((doc_id, 1) for doc_id in range(40)),
        *((doc_id, 0) for doc_id in low_quality),
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        [*(clean | low_quality | injected).items(), (4, clean[4])],
        labels,
        [(1, benchmark_text)],
    )

    docs_df = read_table(spark, folder, "documents")
    expected, dtypes = [*(clean | injected).items(), (4, clean[4])], docs_df.dtypes
    stage_changes = [
        ([], []),
        ([200, 201], [(201, unique_text)]),
        ([202, 4], [(4, clean[4])]),
        ([203], []),
    ]
    for (name, stage), (removed_ids, added_rows) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}.parquet")
        docs_df, expected = (
            read_table(spark, folder, name),
            [row for row in expected if row[0] not in removed_ids] + added_rows,
        )
        assert docs_df.dtypes == dtypes
        assert_rows(
            docs_df.select("doc_id", "text", "n_chars"),
            [(doc_id, text, len(text)) for doc_id, text in expected],
        )

    chunks = rows_of(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).select("doc_id", "text")
    )
    assert all(text in dict(expected)[doc_id] for doc_id, text in chunks)
    assert (
        abs(
            sum(len(text.split()) for _, text in chunks)
            - sum(len(text.split()) for _, text in expected)
        )
        <= 1
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])), []
    )
