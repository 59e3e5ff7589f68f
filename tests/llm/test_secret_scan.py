import random
import string

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col

from rimelake.llm.secret_scan import (
    REDACTION_MASK,
    extract_forest,
    list_candidates,
    train_scanner,
)
from rimelake.sources.datasets import create_dataframe
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    prose,
    records,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

# All credentials in this file are synthetic test data.
MIXED = string.ascii_letters + string.digits
HEX = "0123456789abcdef"
PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN RSA PRIVATE KEY-----\n{}\n-----END RSA PRIVATE KEY-----"
)


def made_up(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def scanner(spark):
    return train_scanner(
        documents(
            spark, [(n, prose(n)) for n in range(50)] + make_edge_case_documents()
        )
    )


def test_redacts_unseen_secrets_and_preserves_non_secret_candidates(spark, scanner):
    secrets, non_secrets = [], []
    for n in range(30):
        secrets += [
            ('é token = "{}"', made_up(n, HEX, 40)),
            ("export SERVICE_SECRET_ACCESS_KEY={}", made_up(n, MIXED + "+/", 40)),
            ("use {} to log in", "ghp_" + made_up(n, MIXED, 36)),
            ("mysql://root:{}@host/db", made_up(n, MIXED + string.digits, 14)),
            ("{}", PRIVATE_KEY_TEMPLATE.format(made_up(n, MIXED, 64))),
        ]
        non_secrets += [
            f"fixed in commit {made_up(n, HEX, 40)}",
            f'"checksum": "{made_up(n, HEX, 64)}"',
            prose(n, 12)
            .replace(" ", "")
            .replace(",", "")
            .replace(".", "")
            .replace("\n", ""),
            'api_key = "YOUR_API_KEY_HERE"',
            "password: ${DATABASE_PASSWORD}",
        ]
    cases = [
        (template.format(value), template.format(REDACTION_MASK))
        for template, value in secrets
    ]
    cases += [(text, text) for text in non_secrets]
    rows = [
        (n, f"{prose(n, 9)} {text} {prose(-n, 9)}") for n, (text, _) in enumerate(cases)
    ]
    result = sorted(
        records(scanner.scan(documents(spark, rows))), key=lambda row: row["doc_id"]
    )
    is_correct = [
        row["redacted"] == row["text"].replace(*case) and row["n_candidates"] > 0
        for row, case in zip(result, cases, strict=True)
    ]
    assert (
        np.mean(is_correct[: len(secrets)]) >= 0.98
        and np.mean(is_correct[len(secrets) :]) >= 0.98
    )


def test_fully_redacts_short_and_quoted_passwords(spark, scanner):
    # These passwords are synthetic test data.
    secrets = [
        ('password = "{}"', "hunter2"),
        ("pwd={}", "x7Qp2"),
        ('passphrase = "{}"', "correct horse battery"),
        ('password = "{}"', "Xk29fhs1,Qz7"),
        ("secret: '{}', user: 'ann'", 'Xk2;9f"hs1 Qz7'),
        ('"password": "{}"', r"Xk29\"fhs1Qz7"),
        ('password = "{} and no closing quote', "Xk29fhs1Qz7"),
    ]
    non_secrets = [
        'password = ""',
        "password = None",
        "if token == 5:",
        "the key: it works",
        'sort_key = "last name"',
        '"password": "Please type your password"',
    ]
    cases = [
        (template.format(value), template.format(REDACTION_MASK))
        for template, value in secrets
    ]
    cases += [(text, text) for text in non_secrets]
    redacted = scanner.redact(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    assert_rows_equal(
        redacted.select("doc_id", "text"),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


def test_preserves_edge_case_rows_and_scans_to_end_of_long_text(spark, scanner):
    long_template = prose("long", 50_000) + ' token = "{}"'
    docs = documents(
        spark,
        [
            *make_edge_case_documents(),
            (1, long_template.format(made_up(1, HEX, 40)), None, None),
        ],
    )
    redacted = scanner.redact(add_conflicting_columns(docs))
    assert redacted.columns == add_conflicting_columns(docs).columns
    assert "Exchange" not in get_physical_plan(redacted)
    expected = [
        *make_edge_case_documents(),
        (1, long_template.format(REDACTION_MASK), None, None),
    ]
    assert_rows_equal(redacted.select(docs.columns), expected)


def test_redacts_complete_and_truncated_key_blocks_and_preserves_trailing_text(
    spark, scanner
):
    lines = [made_up(n, MIXED + "+/", length) for n, length in enumerate([64, 64, 11])]
    body = "\n".join(lines)
    begin_marker = PRIVATE_KEY_TEMPLATE.partition("\n")[0]
    pgp_header = "Version: Example v2.0.1 (Linux)\n\n"
    blocks = [
        f"{begin_marker}\n{body}",
        r"\n".join([begin_marker, *lines]),
        PRIVATE_KEY_TEMPLATE.format(
            f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{body}"
        ),
        PRIVATE_KEY_TEMPLATE.format(body).replace("\n", " "),
        PRIVATE_KEY_TEMPLATE.replace("RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK").format(
            pgp_header + body
        ),
    ]
    template = "The log shows\n{}\n\nand then the report goes on, line\nafter line"
    redacted = scanner.redact(
        documents(spark, list(enumerate(map(template.format, blocks))))
    )
    assert_rows_equal(
        redacted.select("text"), [(template.format(REDACTION_MASK),)] * len(blocks)
    )


def test_retraining_on_reviewed_findings_updates_predictions(spark, scanner):
    paths = ["tests/a.py", ".env"]
    rows = [
        (n, f"token={made_up(n, MIXED, 30)}", "en", paths[n % 2]) for n in range(3000)
    ]
    docs = documents(spark, rows)
    reviewed = list_candidates(docs.filter("doc_id >= 20"))
    retrained = train_scanner(
        docs, reviewed.withColumn("is_secret", col("path") == ".env")
    )
    held_out = docs.filter("doc_id < 20")
    assert all(row["secrets"] for row in records(scanner.scan(held_out)))
    assert all(
        bool(row["secrets"]) == row["doc_id"] % 2
        for row in records(retrained.scan(held_out))
    )


def test_exported_forest_matches_spark_model_predictions(spark):
    features = np.random.default_rng(0).random((200, 3))
    rows = [(float(a * b > c / 2), [a, b, c]) for a, b, c in features.tolist()]
    examples = create_dataframe(spark, rows, "label double, x array<double>")
    examples = examples.withColumn("features", array_to_vector("x"))
    model = RandomForestClassifier(numTrees=5).fit(examples)
    expected = [
        model.predictProbability(Vectors.dense(vector))[1] for vector in features[:30]
    ]
    assert extract_forest(spark, model).predict(features[:30]) == pytest.approx(
        expected
    )
