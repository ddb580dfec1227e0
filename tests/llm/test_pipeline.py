"""The whole text pipeline on a small folder of tables. All texts and addresses are made up for this test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm.pseudonyms import pseudonymise
from panelcast.llm.tokens import load_tokenizer, tokenizer_file

END = 2
NOUNS = "river market teacher window garden letter engine forest village bridge doctor winter".split()
VERBS = "follows carries watches remembers crosses repairs describes leaves".split()


def good_text(rng) -> str:
    def sentence():
        one, other, third = rng.choice(NOUNS, 3)
        return f"The {one} {rng.choice(VERBS)} the {other} near the old {third}, as it did {rng.integers(3, 90)} years ago."

    return "\n".join(" ".join(sentence() for _ in range(3)) for _ in range(6))


def bad_text(rng) -> str:
    return "\n".join(" | ".join(f"{rng.choice(['BUY', 'CLICK', 'WIN', '>>>', '$$$'])}!!! {rng.integers(1e6)}" for _ in range(4))
                     for _ in range(8))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, folder = np.random.default_rng(4), str(tmp_path_factory.mktemp("corpus"))
    texts = [good_text(rng) for _ in range(40)] + [bad_text(rng) for _ in range(40)]
    texts[5] += "\nQuestions go to jane.roe@example.com at any time."
    texts += [texts[7].upper(), texts[7], texts[9].replace("\n", "  ")]
    rows = [(i, text, "en", "made", len(text)) for i, text in enumerate(texts)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
     .repartition(3).write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_every_stage_takes_effect(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    # Junk goes, and so do the later copies, in capitals or with other white space.
    assert sorted(set(pieces.doc_id)) == list(range(40))
    assert (pieces.groupby("sequence_id").length.sum() <= 4096).all()
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()

    # What is packed are the tokens of the text with pseudonyms.
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id") == 5)
    raw, new = docs.first().text, pseudonymise(docs).first().text
    assert "jane.roe@example.com" in raw and "jane.roe@example.com" not in new
    tokenizer = load_tokenizer(tokenizer_file("word_bpe_49k.json"))
    wanted = [*tokenizer.encode(new, add_special_tokens=False).ids, END]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in pieces[pieces.doc_id == 5].token_bytes] == [wanted]


def test_stages_keep_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes
