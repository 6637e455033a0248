"""The whole pipeline on made-up documents, each made for one stage, read back from its token ids."""
import os
import random

from tokenizers import Tokenizer

import corpus_pipeline
from cadenza.session import work_dir

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefgh", k=RANDOM.randint(3, 8))) for _ in range(500)]
GREEK = ["".join(RANDOM.choices("αβγδεζηθ", k=6)) for _ in range(200)]


def prose(n, words=WORDS):
    return " ".join(RANDOM.choices(words, k=n))


def in_lines(words, width):
    return "\n".join(" ".join(words[i:i + width]) for i in range(0, len(words), width))


def test_each_stage_takes_its_documents(spark, scratch):
    clean = {i: "\n".join(prose(25) for _ in range(3)) for i in range(30)}
    line, story, passage = prose(30), prose(150).split(" "), prose(25)
    begin, end = prose(20), prose(20)
    texts = clean | {
        100: None, 101: "12 34", 102: prose(60, GREEK),                       # no known language
        110: f"{prose(20)}\n{line}", 111: f"{line}\n{prose(20)}", 112: line,  # a repeated line
        120: in_lines(story, 12), 121: in_lines(story[:-1], 19),              # near copies whose lines differ
        130: f"{begin} {passage} {end}",                                      # a benchmark passage
        140: prose(3000)}
    spark.createDataFrame([(i, text, "xx" if i < 30 else None, len(text or "")) for i, text in texts.items()],
                          "doc_id long, text string, lang string, n_chars long").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", prose(25)), ("q3", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, filled = {}, {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert piece.start == len(ids.setdefault(piece.doc_id, [])) and piece.length == len(piece.ids)
        ids[piece.doc_id] += piece.ids
        filled.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for places in filled.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert ends[:-1] == [offset for offset, _ in sorted(places)] and ends[-1] <= 1024

    kept = {doc: tokenizer.decode(own[:-1]) for doc, own in ids.items()}
    assert sorted(kept) == [*clean, 110, 111, 120, 130, 140]
    assert {doc: kept[doc] for doc in (*clean, 110, 120, 140)} == {doc: texts[doc] for doc in (*clean, 110, 120, 140)}
    assert kept[111].strip() == texts[111].split("\n")[1]
    assert kept[130].split() == (begin + " " + end).split()


def test_results_of_earlier_stages_go(spark, scratch):
    def stored():
        folder = work_dir(spark).removeprefix("file:")
        return sorted(name.rsplit("-", 1)[0] for name in os.listdir(folder) if name.startswith(tuple(stage.replace(" ", "-") for stage, _ in corpus_pipeline.STAGES)))

    before = stored()
    spark.createDataFrame([(1, prose(20), "xx", 1)], "doc_id long, text string, lang string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", prose(25))], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 1
    assert stored() == sorted([*before, "sequence-packing"])
