"""The five feeds of the warehouse, with their columns in the lake and in the raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

LANDING_FOLDER = "raw_datas"

# Accepted values for the fact table's channel and status columns.
CHANNELS = ("call", "webform", "social")
STATUSES = ("Resolved", "Backlog", "Blocked", "In-Progress")
OPEN_STATUSES = ("Backlog", "Blocked", "In-Progress")


@dataclass(frozen=True)
class Feed:
    """A source feed, mapping a landing folder to a raw table.

    Attributes:
        name: Name of the raw table.
        folder: Name of the landing folder.
        landed_columns: Column names and types in a landed file, excluding the trailing load timestamp. Empty if
            the source defines its own names; such files are mapped to the raw table by column position.
        raw_columns: Column names and types in the raw table, excluding lineage columns.
    """

    name: str
    folder: str = field(compare=False)
    landed_columns: Mapping[str, str] = field(compare=False)
    raw_columns: Mapping[str, str] = field(compare=False)

    def landing_in(self, folder: str | None) -> Feed:
        """Return a copy with the given landing folder, or this feed if none is given."""
        return replace(self, folder=folder.strip("/")) if folder else self

    @property
    def prefix(self) -> str:
        """The object key prefix of this feed's landed files."""
        return f"{LANDING_FOLDER}/{self.folder}/"


CUSTOMERS = Feed(
    name="customers",
    folder="customers",
    landed_columns={
        "customer_id": "string",
        "name": "string",
        "gender": "string",
        "dateofbirth": "date",
        "signup_date": "date",
        "email": "string",
        "address": "string",
    },
    raw_columns={
        "customer_id": "string",
        "name": "string",
        "gender": "string",
        "date_of_birth": "date",
        "signup_date": "date",
        "email": "string",
        "address": "string",
        "load_timestamp": "timestamp_ntz",
    },
)

AGENTS = Feed(
    name="agents",
    folder="agents",
    landed_columns={},
    raw_columns={
        "agent_id": "string",
        "name": "string",
        "experience": "int",
        "state": "string",
        "load_timestamp": "timestamp_ntz",
    },
)

WEBFORMS = Feed(
    name="webforms",
    folder="webforms",
    landed_columns={
        "request_id": "string",
        "customerid": "string",
        "complaint_category": "string",
        "agentid": "string",
        "resolutionstatus": "string",
        "request_date": "timestamp_ntz",
        "resolution_date": "timestamp_ntz",
        "webformgenerationdate": "timestamp_ntz",
    },
    raw_columns={
        "request_id": "string",
        "customer_id": "string",
        "complaint_category": "string",
        "agent_id": "string",
        "resolution_status": "string",
        "request_date": "timestamp_ntz",
        "resolution_date": "timestamp_ntz",
        "webform_generation_date": "timestamp_ntz",
        "load_timestamp": "timestamp_ntz",
    },
)

SOCIAL_MEDIA = Feed(
    name="social_media",
    folder="socialmedias",
    landed_columns={
        "complaint_id": "string",
        "customerid": "string",
        "agentid": "string",
        "complaint_category": "string",
        "resolutionstatus": "string",
        "request_date": "timestamp_ntz",
        "resolution_date": "timestamp_ntz",
        "media_channel": "string",
        "mediacomplaintgenerationdate": "date",
    },
    raw_columns={
        "complaint_id": "string",
        "customer_id": "string",
        "complaint_category": "string",
        "agent_id": "string",
        "resolution_status": "string",
        "request_date": "timestamp_ntz",
        "resolution_date": "timestamp_ntz",
        "media_channel": "string",
        "media_complaint_generation_date": "timestamp_ntz",
        "load_timestamp": "timestamp_ntz",
    },
)

CALL_LOGS = Feed(
    name="call_logs",
    folder="callcenters",
    landed_columns={
        "callid": "string",
        "customerid": "string",
        "agentid": "string",
        "complaint_category": "string",
        "resolutionstatus": "string",
        "call_start_time": "timestamp_ntz",
        "call_end_time": "timestamp_ntz",
        "calllogsgenerationdate": "date",
    },
    raw_columns={
        "call_id": "string",
        "customer_id": "string",
        "complaint_category": "string",
        "agent_id": "string",
        "call_start_time": "timestamp_ntz",
        "call_end_time": "timestamp_ntz",
        "resolution_status": "string",
        "call_logs_generation_date": "timestamp_ntz",
        "load_timestamp": "timestamp_ntz",
    },
)

FEEDS = (CUSTOMERS, AGENTS, WEBFORMS, SOCIAL_MEDIA, CALL_LOGS)
COMPLAINT_FEEDS = (CALL_LOGS, WEBFORMS, SOCIAL_MEDIA)
