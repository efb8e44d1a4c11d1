"""The block list that a setting names."""

from __future__ import annotations

from framevault.llm.url_filter import filter_pages


def test_block_list_from_a_setting(spark, tmp_path):
    # Made-up sites.
    urls = ["http://www.unwanted.example/a", "http://other.example/ads/1", "http://other.example/news", "http://spam-farm.example.org/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    (tmp_path / "blocked.txt").write_text("# unwanted sites\n\nUnwanted.example\nother.example/ads\n")
    verdicts = lambda: [x.verdict for x in filter_pages(spark, str(tmp_path)).orderBy("page_id").collect()]
    assert verdicts() == ["allow", "allow", "allow", "block"]
    spark.conf.set("spark.framevault.blockList", str(tmp_path / "blocked.txt"))
    try:
        assert verdicts() == ["block", "block", "allow", "allow"]
    finally:
        spark.conf.unset("spark.framevault.blockList")
