import pytest

from ridgeline.plans import text
from tests.oracle import assert_same_rows

TEXT_CASES = [
    (text.word_count, text.WORD_COUNT_SQL),
    (text.avg_word_length, text.AVG_WORD_LENGTH_SQL),
    (text.tokenize, text.TOKENIZE_SQL),
    (text.top_words_approx, text.TOP_WORDS_APPROX_SQL),
]


@pytest.mark.parametrize("job,sql", TEXT_CASES, ids=[j.__name__ for j, _ in TEXT_CASES])
def test_text_jobs_match_duckdb_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("job,sql", TEXT_CASES, ids=[j.__name__ for j, _ in TEXT_CASES])
def test_text_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_single_space_tokens(spark):
    df = spark.createDataFrame([("f", 1, "a  b ")], "file_name string, line_no long, line string")
    row = text.token_length_average(df).first()
    assert (row["tokens"], row["characters"], row["avg_length"]) == (4, 2, 0.5)
    toks = [r["token"] for r in text.line_tokens(df).orderBy("position").collect()]
    assert toks == ["a", "", "b", ""]


def test_words_keep_apostrophes_and_case(spark):
    df = spark.createDataFrame([("The cat's hat; the “cat” café x2y",)], "line string")
    got = {r["word"]: r["count"] for r in text.word_frequencies(df).collect()}
    assert got == {"The": 1, "cat's": 1, "hat": 1, "the": 1, "cat": 1, "caf": 1, "x": 1, "y": 1}


def _doc(*requests: str) -> str:
    return "<sms_requests>\n" + "\n".join(requests) + "\n</sms_requests>"


def _req(phone=None, ref="12", brand="BRV", party="P1", variables=True) -> str:
    phone_el = "" if phone is None else f"<target_mobile_no>{phone}</target_mobile_no>"
    vars_el = (f"<sms_template_variables>\n  <brand_code>{brand}</brand_code>\n"
               f"  <party_id>{party}</party_id>\n</sms_template_variables>") if variables else ""
    return (f"<sms_request><sms_campaign_code>C1</sms_campaign_code>{phone_el}"
            f"<sms_template_code>T1</sms_template_code>"
            f"<sms_request_external_ref>{ref}</sms_request_external_ref>"
            f"<sms_request_external_txn_ref>99</sms_request_external_txn_ref>{vars_el}</sms_request>")


@pytest.fixture()
def files(spark):
    # Made-up broadcast documents for the test, including broken ones.
    docs = [
        ("1", _doc(_req("7123456789"), _req("07123456789"), _req("+447123456"),
                   _req("8123456789"), _req(None), _req(""), _req(" 712345678"))),
        ("1", _doc(_req("7123456789"), _req("07123456789"), _req("+447123456"),
                   _req("8123456789"), _req(None), _req(""), _req(" 712345678"))),
        ("2", _doc(_req("7000000000", ref="12x", brand="hlx"), _req("7000000001", variables=False))),
        ("3", "<sms_requests>\n<sms_request><target_mobile_no>7123"),
    ]
    return spark.createDataFrame(docs, "broadcast_id string, xml string")
