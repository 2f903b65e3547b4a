"""Reference model of the governed table that applies stewardship requests sequentially."""

import json
from collections import defaultdict

ATTRIBUTES = ("zone_name", "borough", "service_zone")
LOCATION = "zone_bk_location_id"


class SequentialModel:
    """Applies `requests` to `history`. New versions have no surrogate key."""

    def __init__(self, history: list[dict], requests: list[dict]):
        self.by_location = defaultdict(list)
        for row in sorted(history, key=lambda row: row["version"]):
            self.by_location[row[LOCATION]].append(dict(row))
        self.by_id = {row["sk_zone_id"]: row for row in self.history()}
        self.audit, self.refused = [], []

        handlers = {
            "UPSERT": self._upsert,
            "APPROVE": self._approve,
            "ROLLBACK": self._roll_back,
        }
        deduped = {
            (request["requested_at"], request["request_id"]): request
            for request in requests
        }
        for _, request in sorted(deduped.items()):
            handler = handlers.get(request["action"])
            if handler is None or request["actor"] is None or not handler(request):
                self.refused.append(request["request_id"])

    def history(self) -> list[dict]:
        return [row for versions in self.by_location.values() for row in versions]

    def _upsert(self, request: dict) -> bool:
        versions = self.by_location[request[LOCATION]]
        if None in (
            request[LOCATION],
            request["zone_name"],
            request["borough"],
        ) or _is_stale(request, versions):
            return False
        if not versions:
            self._log(request, self._open(request, request), created_version=1)
        elif all(
            (request[name] or "") == (versions[-1][name] or "") for name in ATTRIBUTES
        ):
            _update_row(versions[-1], request)
        else:
            latest = len(versions)
            self._log(
                request,
                self._open(request, request),
                closed_version=latest,
                new_version=latest + 1,
            )
        return True

    def _approve(self, request: dict) -> bool:
        row = self.by_id.get(request["sk_zone_id"])
        if row is None:
            return False
        row.update(approved_at=request["requested_at"], approved_by=request["actor"])
        _update_row(row, request, approval_reason=request["reason"])
        self._log(request, row, approved_version=row["version"], sk=row["sk_zone_id"])
        return True

    def _roll_back(self, request: dict) -> bool:
        versions = self.by_location[request[LOCATION]]
        target = request["target_version"]
        latest = len(versions)
        if target not in range(1, latest + 1) or _is_stale(request, versions):
            return False
        row = self._open(request, versions[target - 1])
        row["rollback_of_version"] = target
        self._log(
            request,
            row,
            from_version=latest,
            to_target_version=target,
            new_version=latest + 1,
        )
        return True

    def _open(self, request: dict, source: dict) -> dict:
        versions = self.by_location[request[LOCATION]]
        now = request["requested_at"]
        if versions:
            _update_row(versions[-1], request, effective_to_ts=now, is_current=False)
        row = {name: source[name] for name in (LOCATION, *ATTRIBUTES)}
        row.update(version=len(versions) + 1, effective_from_ts=now, is_current=True)
        _update_row(
            row,
            request,
            created_at=now,
            created_by=request["actor"],
            change_reason=request["reason"],
        )
        versions.append(row)
        return row

    def _log(self, request: dict, row: dict, **details) -> None:
        self.audit.append(
            (
                request["request_id"],
                "taxi_zone",
                str(row[LOCATION]),
                *(
                    request[name]
                    for name in ("action", "actor", "reason", "requested_at")
                ),
                json.dumps(details, separators=(",", ":")),
            )
        )


def _is_stale(request: dict, versions: list[dict]) -> bool:
    return (
        bool(versions) and request["requested_at"] < versions[-1]["effective_from_ts"]
    )


def _update_row(row: dict, request: dict, **changes) -> None:
    row.update(changes, updated_at=request["requested_at"], updated_by=request["actor"])
