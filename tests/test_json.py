"""Test the JSON parsing and editing functions, and the account jobs that use them.

All accounts, passwords and malformed documents in this file are synthetic test data.
"""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from martkit.functions.json import (
    ALLOW_DUPLICATE_KEYS_CONF,
    is_json,
    json_set,
    json_text,
    json_value,
    parse,
    parse_exact,
    render,
)
from martkit.plans.accounts import documents, queries
from martkit.session import overridden
from martkit.sources.tables import read_source
from tests.compare import collect_sorted_rows

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=8,
)


def load_exactly(text):
    """Parse JSON, preserving the original text of each number literal."""

    def tag_number(literal):
        return ("number", literal)

    return json.loads(text, parse_int=tag_number, parse_float=tag_number)


@pytest.fixture(scope="module")
def on_documents(frame):
    def evaluate(expression, texts):
        df = frame([(text,) for text in texts], "doc string")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def set_abc_field(value="new"):
    return render(json_set(parse_exact(col("doc")), "abc", json_value(lit(value))))


def test_parse_accepts_only_a_single_complete_object(on_documents):
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": 1}}',
        "{}{}",
        "{} x",
        "{'a': 1}",
        "{},{}",
    ]
    invalid += ['{}, "sources": {}', "{}}]]] junk", "{}] junk", '{}, "x"]']
    is_parsed = parse(col("doc"), "struct<a: int>").isNotNull()
    assert on_documents(is_parsed, invalid) == [False] * len(invalid)
    assert on_documents(is_parsed, [" {}\n", '{"a": "x"}']) == [True, True]


@pytest.mark.parametrize("kind", ["deep", "long"])
def test_valid_json_over_parser_limits_raises_with_document_name(on_documents, kind):
    value = (
        "[" * 1_100 + "]" * 1_100 if kind == "deep" else json.dumps("x" * 21_000_000)
    )
    parsed = parse(col("doc"), "struct<b: int>", name=lit("of project p"))
    assert on_documents(parsed, [f'{{"a": {value}']) == [None]
    with pytest.raises(PySparkException, match="document of project p is valid"):
        on_documents(parsed, [f'{{"a": {value}}}'])


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=10, max_size=15), st.randoms())
def test_is_json_matches_python_on_corrupted_documents(on_documents, values, rng):
    def is_valid_json(text):
        try:
            return json.loads(text) is not Ellipsis
        except ValueError:
            return False

    texts = [json.dumps([value, {"k": value}], indent=1) for value in values]
    for text in texts * 8:
        index = rng.randrange(len(text))
        texts.append(text[:index] + rng.choice(["", *'",SV\\0']) + text[index + 1 :])
    assert on_documents(is_json(col("doc")), texts) == list(map(is_valid_json, texts))


def test_parse_does_not_modify_session_config(spark):
    with overridden(spark, {ALLOW_DUPLICATE_KEYS_CONF: "false"}):
        parse(col("doc"))
        assert spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"


def test_json_set_preserves_unpaired_surrogates(on_documents):
    text = r'{"a": {"b": {}}, "\udc00": "a\ud83d \\ud83d \ud83d\ude00\ud83d"}'
    [edited] = on_documents(set_abc_field(), [text])
    assert json.loads(edited) == json.loads(text) | {"a": {"b": {"c": "new"}}}


def test_json_text_extracts_each_value_type(on_documents):
    cases = {
        '{"a": {"b": "x\\"\\u0416"}}': 'x"Ж',
        '{"a": {"b": ""}}': "",
        '{"a": {"b": "null"}}': "null",
        '{"a": {"b": 1.50}}': "1.50",
        '{"a": {"b": false}}': "false",
        '{"a": {"b": [1e400, "2", null]}}': '[1e400,"2",null]',
        '{"a": {"b": 1, "b": 2}}': "2",
        '{"a": {"b": null}}': None,
        '{"a": {"B": 1}, "b": 2}': None,
        '{"a": [{"b": 1}]}': None,
        '{"a": "{\\"b\\": 1}"}': None,
        '{"a": {"b": 01}}': None,
    }
    assert on_documents(json_text(parse_exact(col("doc")), "ab"), cases) == list(
        cases.values()
    )


def test_json_set_requires_every_parent_to_be_an_object(on_documents):
    texts = [
        '{"z": 1}',
        '{"a": {}}',
        '{"a": {"b": null}}',
        '{"a": {"b": []}}',
        "[]",
        "{",
        "1",
    ]
    texts.append('{"a": {"b": {}}},"keep":"me"')
    assert on_documents(set_abc_field(), texts) == [None] * len(texts)


def test_json_set_preserves_number_literals_and_long_strings(on_documents):
    numbers = f"[1.0, -0, 1E+400, {'9' * 60}, 0.{'1' * 50}]"
    long_text = json.dumps('\\"1, ' * 50_000)
    text = f'{{"a": {{"b": {{}}, "n": {numbers}}}, "t": {long_text}}}'
    expected = load_exactly(text)
    expected["a"]["b"]["c"] = 'a"b\\'
    [edited] = on_documents(set_abc_field('a"b\\'), [text])
    assert load_exactly(edited) == expected


@settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(JSON_VALUES, min_size=10, max_size=20), st.booleans())
def test_json_set_preserves_other_fields_and_is_idempotent(
    on_documents, values, ensure_ascii
):
    def make_document(other, target):
        return json.dumps(
            {"a": {"b": {"c": target, "d": other}}, "c": other},
            ensure_ascii=ensure_ascii,
        )

    edited = on_documents(
        set_abc_field(), [make_document(value, value) for value in values]
    )
    assert list(map(load_exactly, edited)) == [
        load_exactly(make_document(v, "new")) for v in values
    ]
    assert on_documents(set_abc_field(), edited) == edited


def test_accounts_marked_for_reset_match_python_reference(spark, folder):
    before = dict(read_source(spark, folder, "catalog_users").collect())
    after = queries.accounts_marked_for_reset(spark, folder).collect()
    assert sorted(row.email for row in after) == sorted(before)
    for email, doc, applied, password_text in after:
        try:
            expected = load_exactly(before[email])
            expected["authenticationMechanism"]["config"]["password"] = f"reset:{email}"
        except (ValueError, TypeError, KeyError):
            assert (doc, applied, password_text) == (before[email], False, None)
        else:
            assert (load_exactly(doc), applied, password_text) == (
                expected,
                True,
                f"reset:{email}",
            )


class TestPasswordReset:
    DOC = '{"name": 7, "authenticationMechanism": {"config": {"password": "old", "cost": 12}}}'
    ACCOUNTS = [
        ("admin@a.example", DOC),
        ("admin@b.example", "{}"),
        ("user@a.example", DOC),
    ]

    @pytest.fixture(autouse=True)
    def stored_accounts(self, warehouse, frame):
        warehouse.replace(documents.ACCOUNTS, frame(self.ACCOUNTS, "catalog_users"))

    def test_updates_only_matching_documents(self, warehouse):
        matched_df = documents.reset_passwords(
            warehouse, col("email").like("admin@%"), lit("new")
        )
        assert collect_sorted_rows(matched_df) == [
            ("admin@a.example", "7", "new"),
            ("admin@b.example", None, None),
        ]
        changed, *unchanged = collect_sorted_rows(warehouse.read(documents.ACCOUNTS))
        assert json.loads(changed[1]) == json.loads(self.DOC.replace("old", "new"))
        assert unchanged == self.ACCOUNTS[1:]

    def test_no_match_is_a_noop(self, warehouse):
        assert documents.reset_passwords(warehouse, lit(False), lit("new")).isEmpty()
        assert collect_sorted_rows(warehouse.read(documents.ACCOUNTS)) == self.ACCOUNTS

    def test_failure_leaves_table_unchanged(self, warehouse):
        with pytest.raises(PySparkException):
            documents.reset_passwords(
                warehouse, lit(True), raise_error("no hash available")
            )
        assert collect_sorted_rows(warehouse.read(documents.ACCOUNTS)) == self.ACCOUNTS
