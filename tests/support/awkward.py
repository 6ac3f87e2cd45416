"""Synthetic tables sampled from small pools of edge-case values so that every kind of collision occurs."""

import hashlib
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import numpy as np

from tests.support.brute_force import ORDER_HEADER
from tests.support.documents import build_jpeg, build_pdf, build_png
from tests.support.tables import (
    VOLUME_PATH,
    at,
    make_dir_entry,
    file_entry,
    make_listing_row,
    make_request_row,
    make_response_row,
    make_volume_file_row,
)

BATCH_IDS = [-4, 0, 3, 5, 8, 13, 2**40]
FOLDERS = ["/a", "/a/", "/A", "/b", "/c", "/d", "/資料"]
COLLIDING_NAMES = [
    "x.pdf",
    "X.pdf",
    "one/y.pdf",
    "two/y.pdf",
    "\U0001f600/z.pdf",
    "\uff5e/z.pdf",
]
SPECIAL_CHAR_NAMES = ["a+b c.csv", "_hidden.png", "q.pdf?at=10:30", "q.pdf?to=x/y.pdf"]
ESCAPED_NAMES = ["%E3%81%82.jpg#top", "100%.gz", "..%2Fup", "[1]{2}*.png", "%ff"]
BOUNDARY_NAMES = ["folder/", ".", "..", "n" * 255, "あ" * 86]
FILE_NAMES = COLLIDING_NAMES + SPECIAL_CHAR_NAMES + ESCAPED_NAMES + BOUNDARY_NAMES
MALFORMED_ENTRIES = [
    None,
    3,
    "text",
    [],
    {},
    {"name": 1, "type": "file"},
    {"download_url": 7},
    '{"download_url":"u"}',
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>",
    '[{"name":',
    {"message": "Not Found"},
    file_entry("x.pdf"),
    "[] []",
]
TEXTS = [
    None,
    "",
    " padded \t",
    'two\r\nlines   "quoted" \\ \U0001f600 é \x00',
    "Order: 1\nDate: 2024-02-29\n1 A-1 2 x 1.50\nTotal: 3.00",
    "注文: 2\t日付: 2023-02-29 合計: 7",
    "Order: x Order: 3\nDate: 0000-01-01\nSubTotal: 1.234 Total: 5.00",
    "Order: 1234567890123456789 Date: 2024-1-1 Total: ４",
    "Order: 3\r\nTotal: 9999999999999999.99",
]
CSV_FIELDS = [
    ["1", "2", "3", "-0", '"1"', "", "+1", "9223372036854775808"],
    ["1", "2", "003", "", "2147483648"],
    ["A-1", "", '""', '5" disk', " spaced "],
    [
        "",
        "メモ",
        '"a,b"',
        '"two\r\n\r\nlines"',
        '"say ""hi"""',
        '"shut"open"',
        "bare\rreturn",
        "a,b",
    ],
    ["1", "2", "-3", "", "1.0"],
    ["1.50", "2", "-0.5", "", "1.505", ".5"],
    ["2024-02-29", "0001-01-01", "", "2023-02-29", '"2024-02-29\n"'],
]


def generate_edge_case_rows(seed=7):
    rng = random.Random(seed)
    choice = rng.choice
    image = build_png(np.arange(24, dtype=np.uint8).reshape(2, 4, 3), 2)
    contents = [
        b"",
        b"plain",
        b"<HTML>",
        image,
        image[:-1],
        build_jpeg(3, 2, 3),
        build_pdf("cut")[:-9],
        build_pdf("one", "two"),
    ]
    contents += [build_pdf(text) for text in TEXTS[4:]]

    def biased_choice(default, *alternatives):
        return default if rng.random() < 0.7 else choice(alternatives)

    def make_timestamp():
        return at(
            days=choice([0, 0, 0, 1, 7, 8, 23]),
            minutes=5 * rng.randrange(-2, 5),
            microseconds=choice([0, 0, 1]),
        )

    def make_listing_entry():
        content = choice(contents)
        sha = hashlib.sha1(b"blob %d\0%s" % (len(content), content)).hexdigest()
        size = biased_choice(len(content), None, 5.0, "5", 2**64)
        default_entry = file_entry(
            choice(FILE_NAMES), size=size, sha=biased_choice(sha, None, 1, sha.upper())
        )
        return biased_choice(
            default_entry,
            choice(MALFORMED_ENTRIES),
            make_dir_entry(choice(FOLDERS)),
            make_dir_entry(choice(FOLDERS)),
        )

    def make_download_attempt(batch_id, name, attempt_no):
        started_at = make_timestamp()
        return make_response_row(
            batch_id,
            name,
            biased_choice(choice(contents), None, b"plain", b"plain"),
            attempt=attempt_no,
            repo_slug=biased_choice("team/data", None, "unknown", "Team/Data"),
            http_status=biased_choice(200, None, 399, 400, 404, 429, 499, 500),
            error=biased_choice(None, None, "", "timeout"),
            elapsed_ms=choice([None, -5, 0, 1, 300_000, 600_001]),
            started_at=started_at,
            logged_at=started_at + timedelta(days=biased_choice(0, 3, 40)),
        )

    def make_csv_content():
        records = [
            ",".join(biased_choice(choice(pool[:2]), *pool) for pool in CSV_FIELDS)
            for _ in range(rng.randrange(7))
        ]
        lines = [
            biased_choice(ORDER_HEADER, ORDER_HEADER + ",channel", "", "番号,,内容"),
            *records,
            *rng.sample(["", " ", '1,"open'], 2),
        ]
        text = choice(["\n", "\r\n"]).join(
            lines[: rng.randint(1, len(lines))]
        ) + choice(["", "\n", "\r\n", "\r"])
        return text.encode(choice(["utf-8", "utf-8-sig", "cp932"]))

    def add_duplicates_and_shuffle(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    request_cutoff = datetime(2025, 4, 15, tzinfo=timezone.utc)
    modified_cutoff = datetime(2025, 2, 1, tzinfo=timezone.utc)
    folders = ["pdf", "image", "csv", "pdf/old", "PDF", "train"]
    names = sorted(
        {name.rpartition("/")[2] for name in FILE_NAMES}
        | {".dot.pdf", "never listed.pdf"}
    )
    files = [
        make_volume_file_row(f"{folder}/{name}", choice(contents), make_timestamp())
        for folder in folders
        for name in rng.sample(names, 11)
    ]
    files += [
        make_volume_file_row(
            f"csv/{n}{choice(['.csv', '.CSV', ''])}",
            make_csv_content(),
            modified_cutoff + timedelta(seconds=choice([-1, 0])),
        )
        for n in range(60)
    ]
    files += [
        make_volume_file_row("", b"plain", path=path)
        for path in (
            "",
            "/",
            "bare",
            "pdf/relative.pdf",
            "/a//pdf/x.pdf",
            "/../pdf/x.pdf",
        )
    ]
    paths = [file["path"] for file in files]

    return {
        "workspaces": [
            dict(
                workspace_id=n,
                catalog_name=biased_choice("main", "Main", None, "1st", "a-b"),
                schema_name=biased_choice("docs", "select", "docs\n"),
                volume_name=biased_choice("landing", "land", "", "../up", "庫"),
                workload=choice(["documents", "finetuning", "Documents", None]),
            )
            for n in range(40)
        ],
        "load_requests": [
            make_request_row(
                n,
                choice(BATCH_IDS),
                biased_choice(choice(FOLDERS), "b", "", None, "/missing"),
                kind=biased_choice("pdf", "csv", "image"),
                volume_path=biased_choice(VOLUME_PATH, f"{VOLUME_PATH}2"),
                owner=biased_choice("team", "team", None),
                requested_at=request_cutoff
                + timedelta(days=choice([-9, 0, 9]), microseconds=choice([-1, 0])),
            )
            for n in range(70)
        ]
        + [make_request_row(70, 3, None, kind="audio")],
        "listing_responses": add_duplicates_and_shuffle(
            [
                make_listing_row(
                    batch_id,
                    folder,
                    biased_choice(
                        [make_listing_entry() for _ in range(rng.randrange(10))],
                        [],
                        *MALFORMED_BODIES,
                    ),
                    http_status=biased_choice(200, 404, None),
                    received_at=make_timestamp(),
                )
                for batch_id in BATCH_IDS
                for folder in FOLDERS
            ]
        ),
        "download_responses": add_duplicates_and_shuffle(
            [
                make_download_attempt(b, name, n)
                for b in BATCH_IDS
                for name in FILE_NAMES
                for n in range(5)
                if rng.random() < 0.85
            ]
        ),
        "volume_files": files,
        "save_log": add_duplicates_and_shuffle(
            [
                dict(
                    line_id=n,
                    printed_at=make_timestamp() + timedelta(seconds=1),
                    line=biased_choice(
                        f"Saving {choice(paths)}",
                        None,
                        "",
                        "saving /x",
                        f"> Saving {choice(paths)}Saving /x \nSaving y",
                    ),
                )
                for n in range(150)
            ]
        ),
        "pdf_labels": [
            dict(
                path=path,
                doc_type=choice(["order", "quote", "unlabelled", None]),
                total=choice([None, Decimal(3), Decimal(7)]),
            )
            for path in [*paths[:40], "/gone.pdf"]
        ],
        "text_examples": [
            dict(
                example_id=n,
                doc_key=biased_choice(f"key {n % 20}", None, "", "鍵"),
                lang=choice(["en", "", None]),
                category=choice(["order", "Order", "unlabelled", "", None]),
                body=choice(TEXTS),
                created_at=make_timestamp(),
            )
            for n in range(80)
        ],
        "documents": [
            dict(doc_id=n, text=biased_choice(f"text {n % 30}", *TEXTS))
            for n in range(80)
        ],
        # Synthetic chat turns.
        "conversations": add_duplicates_and_shuffle(
            [
                dict(
                    conv_id=n // 3 - 5,
                    turn=choice([0, 1, None]),
                    role=choice(["user", None]),
                    text=choice(TEXTS),
                )
                for n in range(60)
            ]
        ),
    }
