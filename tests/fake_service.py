"""An in-memory fake of the remote API. It serves synthetic responses with no network access and a simulated clock."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping

from airtally.session import register_pickle_by_value
from airtally.sources.service import ApiResponse, ApiConfig

register_pickle_by_value(__name__)


class FakeService:
    """Serve ``records`` by path. ``faults`` maps ``(path, page)`` to responses or exceptions for the first attempts."""

    def __init__(
        self,
        records: dict[str, list],
        faults: dict[tuple[str, int], list] | None = None,
    ) -> None:
        self._records = records
        self._faults = faults or {}
        self._attempts = Counter()
        self._now = 0.0

    def service(self, **overrides: object) -> ApiConfig:
        """Return an ``ApiConfig`` that fetches from this fake, with a default page size of two."""
        return ApiConfig(
            self,
            **{"lanes": 2, "page_size": 2} | overrides,
            clock=self._clock,
            sleep=self._sleep,
        )

    def __call__(self, path: str, params: Mapping[str, object]) -> ApiResponse:
        request_key = path, params["page"]
        self._attempts[request_key] += 1
        for fault in self._faults.get(request_key, [])[
            self._attempts[request_key] - 1 :
        ]:
            if isinstance(fault, Exception):
                raise fault
            return fault
        end = params["page"] * params["limit"]
        matching_records = [
            record
            for record in self._records.get(path, [])
            if _within_bounds(record, params)
        ]
        results = matching_records[end - params["limit"] : end]
        return ApiResponse(
            200,
            json.dumps({"asked": dict(params), "results": results}),
            {"x-ratelimit-limit": "60"},
        )

    def _clock(self) -> float:
        return self._now

    def _sleep(self, seconds: float) -> None:
        self._now += seconds


def _within_bounds(record: dict, params: Mapping[str, object]) -> bool:
    if "period" not in record:
        return True
    start = record["period"]["datetimeFrom"]["utc"]
    return (
        params.get("datetime_from", start) <= start <= params.get("datetime_to", start)
    )
