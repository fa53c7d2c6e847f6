"""End-to-end pipeline tests on synthetic documents, checking each stage's output and that clean documents pass."""

from collections import Counter

import corpus_pipeline
from closecall.llm.byte_bpe import decode_ids
from closecall.llm.frames import materialize
from closecall.llm.queries import BYTE_RANKS, tokenizer_path
from tests.llm.support import (
    make_documents,
    make_labels,
    generate_words,
    with_conflicting_columns,
)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    clean = {n: " ".join(generate_words(n, 80)) for n in range(240)}
    # Synthetic toxic and low-quality documents.
    toxic = {
        n: f"{' '.join(generate_words(n, 80))}. Zorg blyx." for n in range(300, 330)
    } | {330: f"{clean[0]}. You idiot."}
    low_quality = {n: "### ".join(generate_words(n, 80)) for n in range(400, 440)} | {
        440: None,
        441: "",
        442: "spam " * 50_000,
    }
    duplicates = {
        500: clean[1],
        501: clean[2].upper().lower() + " with an ending",
        502: clean[1],
    }
    texts = clean | toxic | low_quality | duplicates
    labels = [(n, int(n not in low_quality), int(n in toxic)) for n in texts if n % 10]
    make_labels(spark, labels).write.parquet(str(tmp_path / "labels.parquet"))
    ids = [*texts, 3]
    docs = make_documents(
        spark,
        [texts[n] for n in ids],
        ids,
        source=[("a", "b", None)[n % 3] for n in ids],
    )
    docs = with_conflicting_columns(
        docs, "toxicity", "kept", "component_id", "copies", "token_ids"
    )

    input_dtypes, id_counts_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in docs.select("doc_id").collect())
        )
    assert id_counts_by_stage[0] == Counter([*clean, *low_quality, *duplicates, 3])
    assert id_counts_by_stage[1] == Counter([*clean, *duplicates, 3])
    assert id_counts_by_stage[2] == Counter(list(clean))
    assert [
        sum(count for n, count in id_counts_by_stage[3].items() if n % 3 == source)
        for source in range(3)
    ] == [160, 133, 67]
    assert id_counts_by_stage[4] == id_counts_by_stage[3]
    decoded = decode_ids(docs, tokenizer_path(BYTE_RANKS)).collect()
    assert all(row["decoded"].decode() == texts[row["doc_id"]] for row in decoded)


def test_empty_input_returns_empty_output(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_labels(spark, []).write.parquet(str(tmp_path / "labels.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        encoded.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
        and encoded.isEmpty()
    )
