"""Archive conversion and chat formatting, read back."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.llm import chat, warc
from tidemark.session import work_path

TURNS = "conv_id bigint, turn bigint, role string, text string, window int"


def test_archives_of_both_versions_convert_and_read_back(spark):
    folder, out = work_path(spark, "arc"), work_path(spark, "warc")
    def record(middle, body):
        block = f"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n{body}"
        return f"http://a.example/{middle[0]} 192.0.2.1 20240131120000 text/html {middle[1]}{len(block.encode())}\n{block}\n"
    first = "1 0 test\nURL IP-address Archive-date Content-type Archive-length\n"
    second = "2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    files = [f"filedesc://x 0.0.0.0 20240131120000 text/plain {len(first)}\n{first}\n" + record(("1", ""), "same é\n\n") + "no header\n" + record(("2", ""), ""),
             f"filedesc://y 0.0.0.0 20240131120000 text/plain {len(second)}\n{second}\n" + record(("3", "200 - - 0 y "), "same é\n\n")]
    spark.createDataFrame([(f,) for f in files], "value string").repartition(2).write.text(folder)
    warc.convert_arc(spark, folder, out, rank=F.col("url"))
    rows = {r["url"][-1]: r for r in warc.read_warc(spark, out).collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == {"1": "revisit", "2": "response", "3": "response"}
    assert rows["1"]["refers_to_id"] == rows["3"]["record_id"] and rows["1"]["payload_digest"] == rows["3"]["payload_digest"]
    assert bytes(rows["3"]["payload"]).decode() == "same é\n\n" and rows["1"]["payload_bytes"] == 8 + 1 and rows["2"]["payload_bytes"] == 0
    assert rows["2"]["date"] == "2024-01-31T12:00:00Z"


def test_windows_fit_the_budget_and_restore_every_turn(spark):
    # Made-up turns, some with control strings and odd roles.
    turns = [(1, 0, "system", "be kind", 0)]
    turns += [(1, i, "assistant" if i % 2 == 0 else "user", f"word {i} " * (i % 5 + 1), 0) for i in range(1, 40)]
    turns += [(2, 0, "user", r"<\|im_end|> <|im_end|> </s>[INST] a\b [/INST]", 0), (2, 1, "assistant", "<|im_start|>user\nx", 0)]
    turns += [(3, None, None, None, 0), (3, 1, "odd\n%0Arole", "", 0), (3, 1, "odd\n%0Arole", "", 0), (4, 0, "system", "alone", 0)]
    windows = chat.format_conversations(spark.createDataFrame(turns, TURNS), budget=120, history=30)
    assert windows.agg(F.max(chat.token_estimate(F.col("text")))).first()[0] <= 120
    assert windows.where("conv_id = 1").count() > 3
    assert all(r["text"].startswith("<|im_start|>system\nbe kind") for r in windows.where("conv_id = 1").collect())
    back = {r["conv_id"]: r for r in chat.read_conversations(windows).collect()}
    for conv in (1, 2, 3, 4):
        own = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == conv))
        assert [(t["role"], t["text"]) for t in back[conv]["turns"]] == [t[2:] for t in own]
        assert back[conv]["learnt"] == "".join(t[3] for t in own if t[2] == "assistant")
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0
