import pytest

import corpus_pipeline
from medley.llm.documents import read_table
from medley.sources.workspace import stage

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def good_texts(spark, sample_dir):
    """Sample texts that are labelled high quality, contain no benchmark item and share no 6-gram."""
    positive_labels = read_table(spark, sample_dir, "labels").filter("quality = 1")
    documents = (
        read_table(spark, sample_dir, "documents")
        .join(positive_labels, "doc_id")
        .orderBy("doc_id")
    )
    items = [row.text for row in read_table(spark, sample_dir, "benchmark").collect()]
    texts = [row.text for row in documents.filter("n_chars > 1000").collect()]
    selected, seen_ngrams = [], set()
    for text in texts:
        ngrams = set(zip(*(text.split()[offset:] for offset in range(6))))
        if not ngrams & seen_ngrams and not any(item in text for item in items):
            selected.append(text)
            seen_ngrams |= ngrams
    return selected


def test_each_stage_removes_its_injected_defects(spark, corpus, sample_dir, good_texts):
    item = read_table(spark, sample_dir, "benchmark").first().text
    rows = [(n, f"{text}\nThe same footer.") for n, text in enumerate(good_texts[:12])]
    # Generate the low-quality document by corrupting a good text.
    rows += [(20, good_texts[12].upper().replace(" ", "!! ")), (21, None), (22, "")]
    rows += [
        (30, good_texts[0].replace(" ", "  ", 3)),
        rows[1],
        (40, f"{good_texts[13]} {item}"),
    ]
    rows += [(None, good_texts[14])]
    docs = corpus([(*row, None, None, None) for row in rows], CORPUS_SCHEMA)

    dropped_ids = []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        filtered = stage(apply_stage(spark, docs, sample_dir))
        assert filtered.dtypes == docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs.collect()}
            - {row.doc_id for row in filtered.collect()}
        )
        docs = filtered
    assert dropped_ids == [{20, 21, 22}, set(), {30}, {40}]
    expected = [*enumerate(good_texts[:12]), (None, good_texts[14])]
    actual = [
        (row.doc_id, row.text)
        for row in docs.filter("n_chars = length(text)").collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(dict(expected))


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
