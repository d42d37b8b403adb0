"""Synthetic retail chain data with a known demand signal and a range of deliberately corrupted rows."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from tests.rows import day, write_tables

SHOPS = (1, 2, 10)
CODES = tuple(f"{number:03d}" for number in range(1, 15))

# Three codes map to the same product. The names are chosen to expose quoting, trimming and sorting bugs.
_PRODUCTS = {
    code: "P001" if code <= "003" else f"{'PЖp'[int(code) % 3]}{code}" for code in CODES
}
_SUBGROUPS = ('tea, "loose"', " Tea\r\nbags ", "")
_KEYWORDS = ("green, black ,green,,white,oolong", 'say "chai",\nmasala', "")
_PROMOTIONS = (
    "DISCOUNT",
    "DISCOUNT",
    "BONUS",
    "discount",
    "DISCOUNT ",
    "Уценка",
    "",
    "0",
    None,
)
_EDGE_CASE_CODES = (
    "{}-6",
    "{}-0",
    "{}-0012",
    "{}-",
    "{}-1.5",
    "{}-x",
    "{}-12345",
    "{}-2-3",
    "{} ",
    "{}-2\n",
    "-4",
    "999",
)
_MALFORMED_DATES = (
    "30.02.2024",
    "2024-02-30",
    "1.1.24",
    " 1.1.2024",
    "1.1.2024\n",
    "2024-1-1",
    "2024-01-01 *",
    "sum",
    "",
    None,
)
_HOLIDAY_FLAGS = ("holiday", "pre_holiday", "rescheduled_working_day")

# Dates are dense until mid-May and from late November, and sparse in between to create long gaps.
_DAYS = (*range(136), 160, 181, 182, 183, 280, 281, *range(325, 366))


def write_small_chain(folder: Path) -> str:
    """Write the chain's raw tables, with duplicate rows and in random order, and return the folder path."""
    rng = Random(7)
    stock = _generate_stock(rng)
    tables = {
        "leftovers": stock,
        "trend_responses": _generate_trend_responses(rng),
        **_generate_pos_tables(rng, stock),
    }
    tables["new_items"] = [
        {
            "oper_day": day(n),
            "shop": shop,
            "goods_code_1c": product,
            "is_new": rng.choice((1, 1, 1, 0, None)),
        }
        for shop in SHOPS
        for product, first_day in (("P001", 20), (_PRODUCTS["013"], 95))
        for n in range(first_day, first_day + 14)
    ]
    subgroups = (*_SUBGROUPS, "TEA", "unanswered", "no words")
    keyword_strings = (*_KEYWORDS, _KEYWORDS[0], "silence", None)
    tables["keyword_groups"] = [
        {"subgroup": name, "keywords": text}
        for name, text in zip(subgroups, keyword_strings)
    ]
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 20 + 1)
        rng.shuffle(rows)
    shops = [{"shop_number": 100 + shop, "shop": shop} for shop in SHOPS] + [
        {"shop_number": 201, "shop": 1}
    ]
    goods = [
        {"goods_code": code, "goods_code_1c": product}
        for code, product in _PRODUCTS.items()
        if code != "008"
    ]
    return write_tables(
        folder,
        shops=shops,
        goods=goods,
        day_sheets=_generate_day_sheets(rng),
        **tables,
        **_generate_plan_tables(rng),
    )


def _inject_nulls(rng: Random, row: dict, null_rate: float = 0.01) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _generate_stock(rng: Random) -> list[dict]:
    rows = []
    for shop in SHOPS:
        for code in CODES:
            base_demand = rng.choice((0.1, 0.3, 0.8, 2, 5))
            first_day = {"013": 95, "014": 340}.get(code, 0)
            for n in (n for n in _DAYS if n >= first_day and rng.random() > 0.03):
                expected_demand = base_demand * (1.8 if day(n).weekday() >= 5 else 1)
                units_sold = sum(rng.random() < expected_demand / 20 for _ in range(20))
                units_sold = (
                    -1
                    if rng.random() < 0.005
                    else round(units_sold * (0.335 if code == "005" else 1), 3)
                )
                price = (
                    50 + 10 * (int(code) // 6) + n // 45 + rng.choice((0, 0, 0, 0.25))
                )
                if (
                    rng.random() < 0.06
                    or n < 3 * (int(code) % 3)
                    or (shop, code) in {(2, "007"), (1, "002")}
                ):
                    price = rng.choice((0, None))
                nullable_fields = {
                    "subgroup": _SUBGROUPS[
                        (
                            0
                            if code <= "003"
                            else (int(code) + (code == "006" and n > 100)) % 3
                        )
                    ],
                    "goods_group": f"group {int(code) % 2}",
                    "category": "food" if code < "012" else "Food",
                    "price": -5 if (code, n) == ("004", 50) else price,
                    "stock": rng.choice((0, -2, 1, 16, 20, 20, 40, 80, 80, 400)),
                    "all_sales_count": units_sold,
                    "all_returns_count": int(rng.random() < 0.05),
                    "all_sales_amount": round(units_sold * 55, 2),
                }
                product = "P001" if code == "009" and n > 70 else _PRODUCTS[code]
                key = {
                    "oper_day": day(n),
                    "shop": shop,
                    "goods_code": code,
                    "goods_code_1c": product,
                }
                rows.append(key | _inject_nulls(rng, nullable_fields))
    return rows


def _generate_pos_tables(rng: Random, stock: list[dict]) -> dict[str, list[dict]]:
    """Generate point-of-sale tables with one receipt per shop and day, based on the sales in ``stock``."""
    baskets = defaultdict(list)
    for row in stock:
        if row["all_sales_count"]:
            baskets[row["oper_day"], row["shop"]].append(row)
    for out_of_range_date in (date(2023, 12, 31), date(2025, 1, 2)):
        baskets[out_of_range_date, 1] = baskets[day(5), 1]

    tables = defaultdict(list)
    for index, ((oper_day, shop), basket) in enumerate(baskets.items()):
        timestamp, uid = datetime.combine(oper_day, time(23, 59, 59)), f"r{index}"
        shop_number = (
            999
            if rng.random() < 0.02
            else 201 if shop == 1 and oper_day.month > 6 else 100 + shop
        )
        receipt_key = _inject_nulls(
            rng,
            {"shift_number": 1, "cash_number": 2, "purchase_number": index // 4},
            0.02,
        )
        receipt_key["shop_number"] = shop_number
        lines = [
            _generate_receipt_line(rng, uid, line_number, row, timestamp)
            for line_number, row in enumerate(basket, start=1)
        ]
        total = sum(line["amount"] or 0 for line in lines)
        if rng.random() > 0.02:
            tables["positions"] += lines
        if rng.random() > 0.02:
            amount = rng.choice((*[round(total, 2)] * 20, 0, None, -3))
            tables["purchases"].append(
                {
                    "uid_purchase": uid,
                    "oper_day": timestamp,
                    "amount": amount,
                    **receipt_key,
                }
            )
        for iddisc in range(2 * index, 2 * index + rng.choice((0, 1, 1, 2))):
            transaction_time = timestamp + timedelta(
                days=rng.choice((0, 0, 0, 0, -20, 90))
            )
            tables["loy_transactions"].append(
                {"iddisc": iddisc, "transaction_time": transaction_time, **receipt_key}
            )
            tables["loy_discount_position"] += [
                {
                    "transaction_id": iddisc,
                    "shop_number": shop_number,
                    "position_order": rng.randint(1, 4),
                    "action_type": rng.choice(_PROMOTIONS),
                }
                for _ in range(rng.randint(0, 4))
            ]
    return tables


def _generate_receipt_line(
    rng: Random, uid: str, line_number: int, stock_row: dict, timestamp: datetime
) -> dict:
    nullable_fields = {
        "goods_code": rng.choice(
            _EDGE_CASE_CODES if rng.random() < 0.1 else ("{}",)
        ).format(stock_row["goods_code"]),
        "quantity": 0 if rng.random() < 0.01 else stock_row["all_sales_count"],
        "amount": round(
            stock_row["all_sales_count"] * 54.5 + rng.choice((0, 0.01, 0.05)), 2
        ),
        "discount_value": rng.choice((0, 1.15)),
    }
    commit_time = timestamp + timedelta(days=rng.choice((*[0] * 30, 1, 110)))
    return {
        "uid_purchase": uid,
        "position_order": line_number,
        "date_commit": commit_time,
        **_inject_nulls(rng, nullable_fields),
    }


def _generate_day_sheets(rng: Random) -> list[dict]:
    rows = []
    for row_date in map(day, (*range(3, 360), 40, 41, 41, 60)):
        dotted_date = rng.choice(
            (f"{row_date:%d.%m.%Y}", f"{row_date.day}.{row_date.month}.{row_date.year}")
        )
        if row_date.weekday() < 5:
            usd = rng.choice((*[round(450 + rng.random() * 9, 2)] * 15, 0, None))
            rows.append({"sheet": "currency", "date_text": dotted_date, "usd": usd})
        if rng.random() < 0.9:
            weather = {
                "tavg": rng.randint(-150, 300) / 10,
                "prcp": rng.choice((0, 0, 2.5)),
            }
            rows.append(
                {
                    "sheet": "weather",
                    "date_text": str(row_date),
                    **_inject_nulls(rng, weather, 0.05),
                }
            )
        if rng.random() < 0.15:
            flags = {name: rng.choice((0, 1, None)) for name in _HOLIDAY_FLAGS}
            rows.append({"sheet": "holidays", "date_text": dotted_date, **flags})
    rows += [
        {"sheet": sheet, "date_text": text, "usd": 1, "tavg": 1, "holiday": 1}
        for sheet in ("currency", "weather", "holidays")
        for text in _MALFORMED_DATES
    ]
    rows.append({"sheet": "notes", "date_text": "1.1.2024"})
    return [{"row_no": index, **row} for index, row in enumerate(rows)]


def _generate_plan_tables(rng: Random) -> dict[str, list[dict]]:
    promotions = [
        {
            "oper_day": day(n),
            "shop": shop,
            "goods_code_1c": product,
            "action_type": rng.choice(_PROMOTIONS),
        }
        for n in range(380)
        for shop in SHOPS
        for product in sorted(set(_PRODUCTS.values()))
        if rng.random() < 0.2
    ]
    outlook = [
        {
            "issued_day": day(n),
            "oper_day": day(n + horizon),
            "tavg": rng.choice((None, n / 10)),
            "prcp": horizon,
        }
        | {name: rng.choice((0, 0, 1, None)) for name in _HOLIDAY_FLAGS}
        for n in range(350, 366)
        for horizon in range(1, 11)
        if rng.random() < 0.3
    ]
    return {
        "promo_plan": promotions + promotions[::9],
        "day_outlook": outlook + outlook[::9],
    }


def _generate_trend_responses(rng: Random) -> list[dict]:
    return [
        {
            "keywords": keywords,
            "window_start": day(start),
            "trend_date": day(n),
            "keyword": keyword,
            "score": rng.choice((None, *range(0, 101, 7))),
        }
        for keywords in (*_KEYWORDS, "no longer listed")
        for start, end in ((-5, 100), (80, 190), (185, 200), (330, 370))
        for n in range(start, end)
        if rng.random() > 0.05
        for keyword in sorted({part.strip(" ") for part in keywords.split(",")[:5]})
    ]
