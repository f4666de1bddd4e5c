import os

from daybars.sources.raw_store import land_files, read_store


def test_landing_writes_inside_the_root_and_reads_back(spark, scratch):
    store = f"{scratch}/store"
    files = spark.createDataFrame(
        [("2026/01/05/AAPL.json", b'{"a": 1}', "AAPL"), ("historical/^GSPC.json", b"{}", "^GSPC"),
         ("../escape.json", b"x", "X"), ("/abs.json", b"y", "Y")],
        "blob_path string, content binary, ticker string",
    )
    written = {r.blob_path: (r.ticker, r.content_length) for r in land_files(files, store).collect()}
    assert written == {"2026/01/05/AAPL.json": ("AAPL", 8), "historical/^GSPC.json": ("^GSPC", 2)}
    assert not os.path.exists(f"{scratch}/escape.json")
    back = {r.blob_path: bytes(r.content) for r in read_store(spark, store).collect()}
    assert back == {"2026/01/05/AAPL.json": b'{"a": 1}', "historical/^GSPC.json": b"{}"}
    # A rerun rewrites the same bytes and leaves no temporary files behind.
    land_files(files, store).collect()
    names = [n for _, _, found in os.walk(store) for n in found]
    assert sorted(names) == ["AAPL.json", "^GSPC.json"]
