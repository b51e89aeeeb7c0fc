from tokenizers import Tokenizer

import corpus_pipeline
from starmill.llm.queries import documents
from starmill.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import generate_prose, write_documents


def test_pipeline_applies_each_stage_and_packs_remaining_documents(
    spark, scratch, tmp_path
):
    passage = generate_prose("passage", 6)
    texts = [
        f"{generate_prose(0, 30)} {passage}",
        "1234 5678",
        f"{generate_prose(0, 30)} {passage} One more.",
        f"{generate_prose(3, 30)} {passage}",
        # The email address is synthetic.
        f"{generate_prose(4, 30)} Ask ann@example.org",
        generate_prose(5, 900),
    ]
    input_dir = write_documents(tmp_path, texts)
    docs, stage_outputs = documents(spark, input_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = scratch.keep(stage(spark, docs, input_dir))
        assert docs.dtypes == documents(spark, input_dir).dtypes
        stage_outputs.append({row.doc_id: row.text for row in docs.collect()})

    assert [sorted(output) for output in stage_outputs] == [[0, 2, 3, 4, 5]] + [
        [0, 3, 4, 5]
    ] * 3
    assert stage_outputs[2] == {
        0: texts[0],
        3: f"{generate_prose(3, 30)} ",
        4: texts[4],
        5: texts[5],
    }
    assert (
        "ann@example.org" not in stage_outputs[3][4]
        and stage_outputs[3] | {4: texts[4]} == stage_outputs[2]
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    packed_token_counts = (
        corpus_pipeline.run(spark, input_dir).groupBy("doc_id").sum("length").collect()
    )
    assert dict(packed_token_counts) == {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in stage_outputs[3].items()
    }
