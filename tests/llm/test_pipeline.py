"""All stages of the corpus pipeline, one after the other, on small made-up documents."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shardframe.session import scratch_root
from tests.llm.conftest import words
from tests.llm.test_corpus import BPE


def _tables(spark):
    """Folders of the scratch folder that hold files."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(scratch_root(spark))
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {str(f.getPath()) for f in fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "*/rows"))}


def test_pipeline(spark, tmp_path):
    passage = "\n".join(words(500 + j, 8) for j in range(7))
    texts = [words(i, 40) for i in range(60)] + [words(3, 40), words(4, 40) + " more", words(90, 30) + "\n" + passage, words(91, 30) + "\n" + passage, "", "123 456", None]
    rows = [(i, t, "en" if i % 3 else None, "abc"[i % 3], len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    before = _tables(spark)
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(_tables(spark) - before) == 1
    coder, ids = Tokenizer.from_file(BPE), {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        ids.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    kept = {i: coder.decode([x for _, some in sorted(parts) for x in some if x]) for i, parts in ids.items()}
    assert not {60, 61, 64, 65, 66} & set(kept) and {62, 63} & set(kept)
    assert sum(words(500, 8) in text for text in kept.values()) <= 1
    assert all(text in (texts[i] or "") or (texts[i] or "") in text for i, text in kept.items() if i not in (62, 63))


def test_pipeline_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
