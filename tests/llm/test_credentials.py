import hashlib

from casemill.llm.credentials import OwnershipConfig, redact_secrets, scan_secrets
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, make_doc_rows
from tests.support import assert_rows

# All credentials in this file are fake test values.
SOURCED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, source string"
FAKE_HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
FAKE_ALPHANUMERIC_TOKEN = "MadeUpForTheTest0123456789xyzQRSTUVW"


def test_detects_each_secret_kind_with_code_point_offsets(table):
    cases = {
        f"😀é Token\" : '{FAKE_HEX_TOKEN}'": [("assign", 13, 53), ("hex", 13, 53)],
        "PASSWD=123456 api_key=12345 APIKEY=token=abcdef": [
            ("assign", 7, 13),
            ("assign", 35, 47),
        ],
        "secret=token = abcdefgh to\u212aen=abcdefgh secret\t=abcdefgh": [],
        f"xAKIA{'Z' * 16} AKIA{'Z' * 15}": [("access", 1, 21)],
        f"{FAKE_HEX_TOKEN[:23]} G{FAKE_HEX_TOKEN[:24]}G": [("hex", 25, 49)],
        f"ghp_{FAKE_ALPHANUMERIC_TOKEN} xoxb-{FAKE_ALPHANUMERIC_TOKEN}": [
            ("forge", 0, 40),
            ("chat", 41, 82),
        ],
        f"sk_live_{FAKE_ALPHANUMERIC_TOKEN} AIza{FAKE_ALPHANUMERIC_TOKEN[:35]}": [
            ("payment", 0, 44),
            ("cloud", 45, 84),
        ],
        f"Authorization: Bearer eyJ{FAKE_ALPHANUMERIC_TOKEN}.eyJ{FAKE_ALPHANUMERIC_TOKEN}.{FAKE_ALPHANUMERIC_TOKEN}": [
            ("jwt", 22, 138),
            ("bearer", 22, 138),
        ],
        "db://me:madeup@host.example http://host.example:80/a@b": [("url", 8, 14)],
        f"-----BEGIN PRIVATE KEY-----\n{FAKE_ALPHANUMERIC_TOKEN}\n-----END PRIVATE KEY-----": [
            ("pem", 27, 65)
        ],
        "é " * 1_000_000 + FAKE_HEX_TOKEN: [("hex", 2_000_000, 2_000_040)],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    results = (
        scan_secrets(
            table(SOURCED_DOCS_SCHEMA, [(*row, None) for row in make_doc_rows(cases)])
        )
        .sort("doc_id")
        .collect()
    )
    assert [[(s.kind, s.start, s.end) for s in row.secrets] for row in results] == list(
        cases.values()
    )


def test_classifies_secrets_by_distinct_owner_and_repository_counts(
    table, many_partitions
):
    cases = {
        "FromTheManual01": (
            [(f"owner{n % 5}", f"repo{n}") for n in range(10)],
            (5, 10, "example"),
        ),
        "TooFewRepos0123": (
            [(f"owner{n}", "fork") for n in range(9)],
            (9, 9, "shared"),
        ),
        "TooFewOwners012": (
            [(f"owner{n % 4}", f"repo{n}") for n in range(30)],
            (4, 30, "shared"),
        ),
        "OneBusyOwner012": (
            [("owner0", f"repo{n % 50}") for n in range(400)],
            (1, 50, "live"),
        ),
        "NobodyKnows0123": ([(None, None)] * 3, (1, 1, "live")),
        "xxxxxxxx": ([("owner0", "repo0")], (1, 1, "weak")),
    }
    rows = [
        (n, f"token={value}", *location)
        for n, (value, (locations, _)) in enumerate(cases.items())
        for location in locations
    ]
    scanned_df = scan_secrets(
        table(f"{SOURCED_DOCS_SCHEMA}, repo string", rows),
        OwnershipConfig(repository_column="repo"),
    )
    verdicts_df = scanned_df.selectExpr("doc_id", "inline(secrets)").select(
        "doc_id", "owners", "repositories", "verdict"
    )
    assert_rows(
        verdicts_df,
        [
            (n, *expected)
            for n, (locations, expected) in enumerate(cases.values())
            for _ in locations
        ],
    )


def test_redaction_merges_overlaps_and_preserves_example_secrets(table):
    redactions = {
        f'é token = "{FAKE_HEX_TOKEN}" and {FAKE_HEX_TOKEN[:30]}': 'é token = "[REDACTED]" and [REDACTED]',
        f"{FAKE_HEX_TOKEN}AKIA{'Z' * 16}, password=X{FAKE_HEX_TOKEN}X.": "[REDACTED], password=[REDACTED]",
        FAKE_HEX_TOKEN[5:]: "[REDACTED]",
        f"\ufeff😀{'é' * 200}{FAKE_HEX_TOKEN}"
        * 20_000: f"\ufeff😀{'é' * 200}[REDACTED]"
        * 20_000,
    }
    rows = [
        (None, text, "owner", 1)
        for text in [*redactions, *redactions, *EDGE_CASE_TEXTS]
    ]
    rows += [(n, "token=FromTheManual01", f"owner{n}", None) for n in range(10)]
    docs_df = table(f"{SOURCED_DOCS_SCHEMA}, spans int", rows)
    assert_rows(
        redact_secrets(docs_df),
        [(n, redactions.get(text, text), *rest) for n, text, *rest in rows],
    )
    assert redact_secrets(docs_df.limit(0)).count() == 0
