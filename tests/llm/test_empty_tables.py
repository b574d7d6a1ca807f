"""Every operation on a table without rows."""

import pytest

from invoicelake.llm.byte_bpe import encoding_digests
from invoicelake.llm.chat import conversation_digests
from invoicelake.llm.packing import pack_documents
from invoicelake.llm.revisits import resolve_revisits
from invoicelake.llm.secret_scan import mask_documents, secret_summary
from invoicelake.llm.sharding import shard_documents
from invoicelake.llm.text_search import search_documents
from invoicelake.llm.url_rules import SECTION_RULES, judge_urls


@pytest.mark.parametrize("operation", [encoding_digests, pack_documents, mask_documents, secret_summary, shard_documents])
def test_no_documents(documents, operation):
    assert operation(documents([])).collect() == []


def test_no_documents_or_no_queries_to_search(documents):
    some = documents(["some words"]).selectExpr("doc_id as query_id", "text")
    assert search_documents(documents([]), some).collect() == []
    assert search_documents(documents(["some words"]), some.limit(0)).collect() == []


def test_no_pages_conversations_or_captures(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), SECTION_RULES).collect() == []
    assert conversation_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
    captures = "record_id long, url string, captured_at timestamp, kind string, headers array<struct<name:string,value:string>>, body string"
    assert resolve_revisits(spark.createDataFrame([], captures)).collect() == []
