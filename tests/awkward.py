"""Small edge-case tables with nulls, blanks, duplicates, ties, line breaks and skewed keys.

All people, firms, sites and numbers are synthetic, and the text is intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

HOSTS = [
    *[f"{name}.example" for name in "abcdefgh"],
    "a.test",
    "m.a.example",
    "hcp.b.example",
    "b-hcp.example",
    "bhcp.example",
    "hcp.zuvrelix.example",
    "qorvantyl.example",
    "c .example",
    ".example",
    "nodot",
    "ÉTUDE.example",
]
PATHS = ["", "", "", "/", "//", "/p", "/p/q", "/p?x=1", "/hcp", "/HCP/zuvrelix"]
PATHS += ["/a.example", '/"x",y', "/ ", "\t", "/資"]
EMPTY_URLS = [None, "", " ", "http://", "www./", "/"]
CATEGORIES = [
    *["Pharma"] * 7,
    *[
        "Med Device",
        "Publisher",
        "Publisher",
        "Reference Tool",
        "Medical Education",
        "Multi-Channel Marketing",
    ],
    *[
        "Professional Social",
        "Medical Association",
        "Recruiter",
        "Recruiter",
        "pharma",
        "Pharma ",
        "",
        None,
    ],
]
DISEASE_CATEGORIES = [
    "Oncology",
    "Oncology",
    "oncology, Oncology",
    "Lung,\nSkin",
    " Skin ",
    ",",
    "",
    None,
]
DISEASES = [
    *[
        "Asthma",
        "Severe Asthma",
        "asthma, COPD, asthma",
        "non-small cell lung cancer",
        "Lung\nCancer,\r\nHIV/AIDS",
    ],
    *[
        "lung cancer, a",
        "farmer's lung",
        "café-au-lait, h1n1",
        "aaaaaaaa, aaaaaaa",
        ", ,",
        "",
        None,
    ],
]
FIRMS = ["Firm A", "Firm A", "firm a", 'Firm "B", Inc.', " Firm C ", "#4", "", None]
SPECIALTIES = [
    *["Medical Oncology (ON)", "Family Medicine"] * 3,
    "Psychiatry (P)",
    " oncology ",
    "Ünclear",
    "",
    None,
]
GROUPS = ["Oncology", "Primary Care", "Primary Care", "Unlisted", "", None]
DAYS = [
    *[
        datetime(2016, 2, 29),
        datetime(2016, 5, 1),
        datetime(2017, 1, 1),
        datetime(2017, 2, 1),
        datetime(2017, 4, 30),
    ],
    *[datetime(2017, 5, day) for day in range(1, 14)],
    *[datetime(2017, 7, 31), datetime(2017, 8, 1), datetime(2017, 8, 20)],
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all input tables. One visitor has a third of the page views, and one session a tenth."""
    rng = random.Random(seed)
    choice = rng.choice
    dg_ids = [f"U{i:03d}" for i in range(117)] + ["", " U001", 'Ü,"1']
    npis = range(1000, 1400)

    def random_url() -> str | None:
        prefix = choice(["", "", "www.", "http://", "HTTPS://WWW.", " www."])
        return (
            choice(EMPTY_URLS)
            if rng.random() < 0.05
            else prefix + choice(HOSTS) + choice(PATHS)
        )

    def random_timestamp() -> datetime | None:
        offset = choice(
            [
                timedelta(0),
                timedelta(seconds=86399),
                timedelta(seconds=rng.uniform(0, 86399)),
            ]
        )
        return None if rng.random() < 0.03 else choice(DAYS) + offset

    def random_fingerprint() -> str | None:
        return choice([None, "", *[f"F{rng.randrange(12)}"] * 8])

    def random_count() -> int | None:
        return choice([None, 0, 1, 2, 7, 40])

    def random_catalog_entry(columns: list[str]) -> dict:
        sub_category = choice(
            ["Branded HCP", " Unbranded Consumer\t", "branded hcp", "General", "", None]
        )
        values = [
            choice(["2017-01-05", "1/5/17", None]),
            random_url(),
            choice(CATEGORIES),
            sub_category,
        ]
        values += [
            choice(DISEASE_CATEGORIES),
            choice(DISEASES),
            choice(['"mild", early', "\\N", None]),
            choice(FIRMS),
        ]
        return dict(zip(columns, values, strict=True))

    catalog_columns = [
        "dt_first_view",
        "url",
        "site_category",
        "site_sub_category",
        "disease_category",
        "disease",
    ]
    delivery_columns = [
        "first_view",
        "site",
        "category",
        "sub_category",
        "disease_area",
        "disease_name",
    ]
    catalog = [
        {
            "url_category_id": category_id,
            **random_catalog_entry([*catalog_columns, "sub_disease", "pharma_firm"]),
        }
        for category_id in rng.sample(range(-5, 300), 70)
    ]
    for row in catalog[:12]:
        row["url"] = choice(catalog)["url"]
    delivery = [
        {
            "line_no": line_no,
            **random_catalog_entry([*delivery_columns, "sub_disease", "remark"]),
        }
        for line_no in rng.sample(range(200), 60)
    ]
    for row in delivery[:35]:
        row["site"] = choice(catalog)["url"]

    return {
        "url_categories": catalog,
        "catalog_delivery": delivery,
        "visitors": [
            {
                "visitor_id": visitor_id,
                "dg_id": dg_id,
                "identity_type": choice(["AUT", "AUT", "aut", "AUT ", "EML", None]),
                "professional_designation": choice(
                    ["Physician", "Physician", "NP", "", None]
                ),
                "npi_number": choice([None, 9999999999, *rng.sample(npis, 7)]),
                "primary_specialty": choice(SPECIALTIES),
                "primary_specialty_group": choice(GROUPS),
                "birth_year": choice([None, 1960]),
                "grad_year": choice([None, 1900, 1950, 1951, 1990, 2017]),
                "gender": choice(["F", "M", "", None]),
                "suspected_bot": (
                    choice(["Y", "y", None, *"NNNNNN"]) if visitor_id else "N"
                ),
            }
            for visitor_id, dg_id in enumerate(dg_ids)
        ],
        "web_events": [
            {
                "event_id": event_id,
                "dg_id": choice(
                    [dg_ids[0], *rng.sample([*dg_ids[15:], None, None, "stranger"], 2)]
                ),
                "session_id": choice(
                    [choice([None, ""]), "busy", *[f"S{rng.randrange(700)}"] * 8]
                ),
                "event_ts": random_timestamp(),
                "url": random_url(),
                "host": choice([*HOSTS, "", None]),
                "fragment": choice([None, None, "", "top", "Top "]),
                "machine_fingerprint": (
                    random_fingerprint() if rng.random() < 0.03 else f"P{event_id}"
                ),
            }
            for event_id in rng.sample(range(-100, 5000), 1500)
        ],
        "devices": [
            {
                "machine_fingerprint": choice(
                    [
                        random_fingerprint(),
                        *[f"P{rng.randrange(5000)}" for _ in range(2)],
                    ]
                ),
                "platform": choice(["Windows", "windows", "iOS", "", None]),
                "mobile": choice(["Y", "N", "", None]),
            }
            for _ in range(300)
        ],
        "unknown_traffic": [
            {
                "traffic_date": choice(
                    [
                        *[f"{day:%Y-%m-%d}" for day in DAYS],
                        "2017-02-30",
                        "2017-5-1",
                        "2017-05-01\n",
                        "Total",
                        "",
                        None,
                    ]
                ),
                "site_domain": random_url(),
                "unqualified": choice(["no cookie", "", None]),
                "sessions": random_count(),
                "unique_urls": random_count(),
                "pageviews": random_count(),
            }
            for _ in range(600)
        ],
        "target_lists": [
            {
                "list_name": name,
                "npi_number": choice([None, 9999999999, *rng.sample(npis, 20)]),
            }
            for name, size in {
                "wide": 1500,
                "Congrès, 2017/a": 250,
                "Congr?s, 2017/a": 100,
                "": 100,
            }.items()
            for _ in range(size)
        ]
        + [{"list_name": "nobody", "npi_number": 5}],
        "specialty_universe": [
            {
                "practitioner_type": choice(["Physician", "NP", "", None]),
                "primary_specialty_group": choice(
                    ["Oncology", "Primary Care", "Surgery", "", None]
                ),
                "specialty": choice(SPECIALTIES),
                "total_tagged": random_count(),
                "total_universe": random_count(),
            }
            for _ in range(30)
        ],
    }
