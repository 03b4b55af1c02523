"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from mercato.llm import jobs, personal_data, tables


def test_pipeline_packs_kept_documents_once(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in tables.read_table(spark, small_dir, "documents").collect()}
    pieces = corpus_pipeline.run(spark, small_dir).collect()
    kept = {r["doc_id"] for r in pieces}
    assert kept <= set(texts) and len(kept) > len(texts) / 2
    # No exact copies are left.
    assert len({texts[i] for i in kept if texts[i]}) == len([i for i in kept if texts[i]])
    used: dict[int, list] = {}
    for r in pieces:
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in map(sorted, used.values()):
        ends = [at + length for at, length in places]
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= jobs.CAPACITY


def test_pipeline_learns_secrets_from_all_values(spark, monkeypatch):
    learned = []

    class Watched(personal_data.GBTClassifier):
        def fit(self, examples):
            learned.append(examples.count())
            return super().fit(examples)

    monkeypatch.setattr(personal_data, "GBTClassifier", Watched)
    monkeypatch.setattr(personal_data, "LABEL_WEIGHT", 50)
    # Made-up credentials and numbers for the test.
    rows = [(i, f"password = k{i}zq{i * 7}xw" if i % 4 == 0 else f"We sold {100000 + i}.{i} units.", "en", "a", 1) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    clean = {r["doc_id"]: r["text"] for r in corpus_pipeline.redact_personal_data(spark, documents, "").collect()}
    assert len(clean) == 400 and all(clean[i] == "password = [secret]" for i in range(0, 400, 4))
    assert learned[0] >= 300
