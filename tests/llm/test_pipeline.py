"""Test the queries and pipeline end to end on full data directories. The junk documents are synthetic test data."""

import inspect
from collections import Counter

import pytest

import corpus_pipeline
from afterbell.llm import queries
from tests.llm.corpus import (
    documents,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

QUERIES = [
    query
    for query in vars(queries).values()
    if inspect.isfunction(query)
    and list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "benchmark": "item_id long, text string",
        "labels": "doc_id long, quality int, toxic int",
        "pages": "page_id long, url string, html string",
        "embeddings": "vec_id long, embedding array<float>",
    }.items():
        spark.createDataFrame([], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(1000, 60)
    clean = {seed: generate_text(seed, 40 + seed) for seed in range(120)}
    junk = {
        200 + seed: generate_text(seed, 80).upper().replace(" ", "!! ")
        for seed in range(40)
    }
    duplicates = {300: clean[100], 301: replace_words(clean[110], {70})}
    overlapping = {
        400: f"{generate_text(400, 90)} {passage}",
        401: f"{passage} {generate_text(401, 90)}",
    }
    docs = documents(
        spark,
        [*(clean | junk | duplicates | overlapping).items(), *make_edge_case_rows()],
    )
    labels = [
        (doc_id, int(doc_id in clean))
        for doc_id in [*list(clean)[::2], *list(junk)[::2]]
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = docs.collect()
        assert name == "packing" or tuple(docs.columns) == corpus_pipeline.COLUMNS
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    assert set(clean | duplicates | overlapping) <= set(ids["quality"]) and set(
        junk
    ).isdisjoint(ids["quality"])
    assert (
        set(ids["quality"]) - set(ids["near_duplicates"]) == set(duplicates)
        and ids["near_duplicates"][9005] == 1
    )
    texts = {row.doc_id: row.text for row in outputs["repeated_passages"]}
    assert texts[400] == overlapping[400] and texts[401].strip() == generate_text(
        401, 90
    )
    assert all(texts[n] == clean[n] for n in clean)
    assert all(row.n_chars == len(row.text) for row in outputs["repeated_passages"])
    assert set(ids["mixing"]) <= set(texts) and {
        ids["mixing"][doc_id] for doc_id in clean
    } <= {0, 1, 2}
    assert ids["mixing"] != ids["repeated_passages"]
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == ids["mixing"]
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES[1:],
    ids=list(dict(corpus_pipeline.STAGES[1:])),
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, empty_folder, name, stage
):
    input_ids = Counter(doc_id for doc_id, _ in make_edge_case_rows())
    rows = stage(spark, documents(spark, make_edge_case_rows()), empty_folder).collect()
    output_ids = Counter(
        row.doc_id for row in rows if name != "packing" or row.start == 0
    )
    if name == "mixing":
        assert output_ids and output_ids <= input_ids + input_ids
    else:
        assert (
            input_ids - output_ids == Counter([9005] * (name == "near_duplicates"))
            and not output_ids - input_ids
        )
