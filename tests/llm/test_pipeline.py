import random
from pathlib import Path

import corpus_pipeline
from tests.llm.support import documents, mutate_text, generate_text
from tests.support import get_input_files, make_df, to_sorted_tuples


def test_each_stage_drops_its_target_document_and_remainder_is_packed(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 300) for _ in range(5)] + [
        generate_text(rng, 100_000)
    ]
    benchmark_text = generate_text(rng, 25)
    # The insults are synthetic test data.
    texts_to_drop = ["you stupid, worthless idiot", clean_texts[0].replace(" ", "\n")]
    texts_to_drop += [
        mutate_text(rng, clean_texts[1], 3),
        f"{generate_text(rng, 80)} {benchmark_text}",
    ]
    documents(spark, clean_texts + texts_to_drop).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    input_ids = []
    input_files = []
    inputs_on_disk = []

    def spy_on_stage(stage):
        def wrapper(spark, docs_df, data_dir):
            input_ids.append(
                [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")]
            )
            input_files.append(get_input_files(docs_df))
            inputs_on_disk.append(
                [
                    stage_index
                    for stage_index, files in enumerate(input_files)
                    if all(map(Path.exists, files))
                ]
            )
            return stage(spark, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    assert input_ids == [[*range(6), *range(first_id, 10)] for first_id in range(6, 11)]
    assert inputs_on_disk == [[0], [0, 1], [0, 2], [0, 3], [0, 4]]
    totals = to_sorted_tuples(chunks_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert [
        (doc_id, doc_tokens == packed_tokens)
        for doc_id, doc_tokens, packed_tokens in totals
    ] == [(i, True) for i in range(6)]
