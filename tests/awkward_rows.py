"""Edge-case rows that conform to the raw schemas. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

BAD_DATES = [
    None,
    None,
    "",
    "n/a",
    "2025",
    "2025-02-30",
    "0000-01-01",
    "05.06.2025",
    "2025-06-05 10:30",
    "2025-6-5\n",
]
AMOUNTS = [
    "9.90",
    " 24.5 ",
    "59",
    "59",
    "-9.90",
    "0",
    "1.005",
    "1e2",
    ".5",
    "-0.004",
    "5900",
    "19,99",
    "NaN",
    "",
    None,
]
STATUSES = [
    "active",
    "Active\xa0",
    "churned",
    "\tCHURNED\n",
    " churned",
    "paused",
    "unknown",
    "  ",
    "активна",
    None,
]
EVENT_NAMES = [
    "app_open",
    " App_Open ",
    "feature_a",
    "FEATURE_B\x1f",
    "feature a",
    "отчёт",
    "x" * 300,
    "",
    None,
]
CHANNELS = [
    "ads",
    "ads",
    "Ads",
    "social",
    "social ",
    "unknown",
    "conversion",
    "каталог",
    "",
    None,
]
REGIONS = [
    "North",
    "North",
    "NORTH",
    "South",
    "East",
    "West",
    "Север",
    "Isles",
    "unknown",
    " ",
    "",
    None,
]


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every raw table. Each foreign key is skewed, with one hot key in about a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(max_id: int, hot_key_fraction: float = 0.0) -> int | None:
        return (
            1
            if rng.random() < hot_key_fraction
            else None if rng.random() < 0.06 else rng.randint(-2, max_id)
        )

    def random_date() -> date:
        day = date(2025, 5, 20) + timedelta(days=rng.randint(0, 145))
        return choice(
            [day, day, day, day.replace(day=1), day.replace(day=1) - timedelta(days=1)]
        )

    def format_noisy_date(day: date, *outliers: str) -> str | None:
        if rng.random() < 0.12:
            return choice([*BAD_DATES, *outliers, *outliers])
        return choice([day.isoformat(), f"{day.year}-{day.month}-{day.day}"])

    def make_row(**fields: object) -> dict:
        return fields | {
            "loaded_at": datetime(2025, 6, 1)
            + timedelta(minutes=30 * rng.randint(0, 6000))
        }

    signup_dates = {user_id: random_date() for user_id in (None, *range(-2, 91))}
    users = [
        make_row(
            user_id=user_id,
            signup_date=format_noisy_date(
                choice([signup_dates[user_id]] * 4 + [random_date()]), "2099-12-31"
            ),
            region=choice(REGIONS),
        )
        for user_id in (random_id(80, 0.2) for _ in range(170))
    ]
    sessions = [
        make_row(
            session_id=random_id(500, 0.1),
            user_id=random_id(90, 1 / 3),
            session_date=format_noisy_date(random_date(), "1970-01-01"),
            utm_source=choice(CHANNELS),
            utm_medium=choice(["cpc", "email", "", None]),
            utm_campaign=choice(["spring", 'say "hi", twice', "y" * 3000, None]),
        )
        for _ in range(600)
    ]
    prices = [
        (1, "Basic", "9.90"),
        (2, "Pro", " 24.5"),
        (3, "Pro", "on request"),
        (4, None, "5"),
        (2, "Max", "27"),
    ]
    prices += [(None, "Lost", "1"), (5, "none", "0"), (6, "Credit", "-3")]
    plans = [
        make_row(plan_id=plan_id, plan_name=name, monthly_price=price)
        for plan_id, name, price in prices
    ]
    subscriptions = [
        make_row(
            subscription_id=random_id(200, 1 / 3),
            user_id=random_id(90, 1 / 3),
            plan_id=choice([1, 1, 1, 2, 2, 2, 3, 4, 5, 6, 9, None]),
            start_date=format_noisy_date(start, "2023-11-15"),
            end_date=choice(
                [
                    None,
                    format_noisy_date(
                        start + timedelta(days=choice([-5, 0, 1, 10, 30, 30, 61])),
                        "9999-12-31",
                    ),
                ]
            ),
            status=choice(STATUSES),
        )
        for start in (random_date() for _ in range(500))
    ]
    invoices = [
        make_row(
            invoice_id=random_id(500, 0.1),
            subscription_id=random_id(210, 1 / 3),
            period_start=format_noisy_date(start),
            period_end=format_noisy_date(
                start + timedelta(days=choice([-3, 0, 1, 30, 30, 30, 400]))
            ),
            invoice_date=format_noisy_date(start, "2099-12-31", "1970-01-01"),
            amount=choice(AMOUNTS),
            is_paid=choice([True, True, True, False, None]),
        )
        for start in (random_date() for _ in range(700))
    ]
    events = [
        make_row(
            user_id=user_id,
            event_date=format_noisy_date(
                choice(
                    [
                        random_date(),
                        signup_dates[user_id]
                        + timedelta(days=choice([-1, 0, 1, 6, 7, 8, 30])),
                    ]
                ),
                "0001-01-01",
                "2025-04-25",
                "9999-12-31",
            ),
            event_name=choice(EVENT_NAMES),
        )
        for user_id in (random_id(90, 1 / 3) for _ in range(1500))
    ]
    spend = [
        {
            "channel": choice([*CHANNELS[:5], None, "radio"]),
            "spend": choice([Decimal("12.50"), Decimal(-3), None]),
        }
        for _ in range(40)
    ]
    for row in spend:
        row["spend_date"] = choice(
            [
                None,
                date(2025, 1, 31),
                date(2025, 7, 1),
                date(2025, 9, 30),
                date(2025, 10, 1),
            ]
        )
    spend += [
        {"channel": "каталог", "spend": Decimal(0)},
        {"channel": "print", "spend": None},
    ]
    return {
        "raw_users": users,
        "raw_sessions": sessions,
        "raw_plans": plans,
        "raw_subscriptions": subscriptions,
        "raw_invoices": invoices,
        "raw_events": events + events[:60],
        "raw_channel_spend": spend,
    }
