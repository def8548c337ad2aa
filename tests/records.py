"""Factories for input records. All names, phone numbers, addresses and messages in the tests are synthetic."""

import json
from datetime import UTC, date, datetime, time, timedelta


def at(text: str) -> datetime:
    """Parse an ISO timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_order(
    seq,
    amount=1_000,
    on="2024-03-01",
    *,
    no=None,
    paid_at=1,
    fetched="2024-01-01",
    **orderer,
) -> dict:
    """Build a storefront order placed at noon shop time on the given date; ``on=None`` leaves its time unknown."""
    return {
        "seq": seq,
        "fetched_at": at(fetched),
        "order_no": f"o{seq}" if no is None else no,
        "order_time": int(at(f"{on} 03:00").timestamp()) if on else 0,
        "payment": {"payment_time": paid_at, "payment_amount": amount},
        "orderer": orderer,
    }


def item(name, qty=1, price=100, **options) -> dict:
    option_info = [{"key": key, "value": value} for key, value in options.items()]
    return {
        "prod_name": name,
        "qty": qty,
        "item_price": price,
        "option_info": option_info,
    }


def make_oms_order(
    seq, no, *items, status="OSS02", on="2025-02-01", extract=1, **fields
) -> dict:
    """Build an order management system (OMS) record with all items in one section."""
    return {
        "seq": seq,
        "extract_id": extract,
        "order_no": no,
        "order_date": on and f"{on}T01:02:03.000Z",
        "section_status_cd": status,
        "order_section_list": [{"order_section_item_list": list(items)}],
        **fields,
    }


def line(no, product, qty=1, on="2024-03-01", price=100, status="done") -> dict:
    """Build a stored order line."""
    return {
        "order_no": no,
        "order_date": on and day(on),
        "product": product,
        "option_name": "",
        "qty": qty,
        "price": price,
        "status": status,
    }


def ad(spend, purchases=0, value=0, **fields) -> dict:
    """Build an ad record with its metrics encoded as strings."""
    return {
        "spend": str(spend),
        "actions": [{"action_type": "purchase", "value": str(purchases)}],
        "action_values": [{"action_type": "purchase", "value": str(value)}],
        **fields,
    }


def run(run_id, on, account=None, started=None) -> dict:
    """Build a daily run record. The start time defaults to 09:00 shop time on the day after the report date."""
    started_at = (
        at(started)
        if started
        else datetime.combine(day(on) + timedelta(days=1), time(), UTC)
    )
    return {
        "run_id": run_id,
        "report_date": day(on),
        "started_at": started_at,
        "ad_account": account and [account],
    }


def listing(run_id, brand, *product_names, sort_code="POPULAR", price=1_000) -> dict:
    goods = [{"goods_name": name, "price": price} for name in product_names]
    return {"run_id": run_id, "brand": brand, "sort_code": sort_code, "goods": goods}


def _serialize_content(content) -> str | None:
    return json.dumps(content) if isinstance(content, dict) else content


def reply(reply_id, on, content, brand=None) -> dict:
    """Build a model reply: a competitor analysis if ``brand`` is given, otherwise a briefing."""
    kind = "competitor" if brand else "briefing"
    return {
        "reply_id": reply_id,
        "report_date": day(on),
        "kind": kind,
        "brand": brand,
        "reply": _serialize_content(content),
    }


def message(message_id, text, user="staff", sent="2024-03-02 03:00") -> dict:
    payload = json.dumps({"userRequest": {"utterance": text, "user": {"id": user}}})
    return {"message_id": message_id, "received_at": at(sent), "payload": payload}


def page(page_id, crawl_id, page_no, body, feed="shop") -> dict:
    return {
        "page_id": page_id,
        "feed": feed,
        "crawl_id": crawl_id,
        "page_no": page_no,
        "fetched_at": at("2024-03-01"),
        "body": _serialize_content(body),
    }


def make_shop_response(*orders, pages=1) -> dict:
    """Build a successful storefront API response containing the given orders."""
    api_orders = [
        {
            name: record[name]
            for name in ("order_no", "order_time", "payment", "orderer")
        }
        for record in orders
    ]
    return {
        "code": 200,
        "data": {"list": api_orders, "pagenation": {"total_page": pages}},
    }
