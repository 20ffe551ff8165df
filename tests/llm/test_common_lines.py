"""Texts without the lines that a host repeats."""

from faultsift.llm.line_frequency import judge_quality, remove_common_lines


def test_common_lines_leave_the_text(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = [f"own {a} words\n\nHome  about 7 us\nend {a}" for a in letters] + ["home about 8 us", None, ""]
    rows = [(i, t, "s", "x") for i, t in enumerate(texts)] + [(99, "home about 7 us", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, gone string")
    left = remove_common_lines(docs)
    assert left.columns == docs.columns
    expected = [f"own {a} words\n\nend {a}" for a in letters] + ["", None, ""]
    assert {r.doc_id: r.text for r in left.collect()} == dict(enumerate(expected)) | {99: "home about 7 us"}
    removed = {r.doc_id for r in judge_quality(docs).where("n_common_lines > 0").collect()}
    assert removed == set(range(27))
