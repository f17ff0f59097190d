"""The messages that the service logs, and how they combine into requests."""

from dataclasses import dataclass
from enum import StrEnum, auto


class Kind(StrEnum):
    """Short name of a message template supported by the views and reports."""

    COUNT_START = auto()
    COUNT_SQL = auto()
    COUNT_COMPLETE = auto()
    COUNT_FAILED = auto()
    DATASET_START = auto()
    DATASET_COMPILED = auto()
    DATASET_COMPLETE = auto()
    DATASET_FAILED = auto()
    DEMOGRAPHICS_START = auto()
    DEMOGRAPHICS_COMPILED = auto()
    DEMOGRAPHICS_COMPLETE = auto()
    SAVE_START = auto()
    SAVE_PAYLOAD = auto()
    SAVE_FAILED = auto()
    QUERY_DELETE = auto()
    HINTS_SEARCH = auto()
    HINTS_FOUND = auto()
    CONCEPT_CHILDREN = auto()
    LOGIN = auto()
    UNAUTHORIZED = auto()
    REDCAP_EXPORT = auto()


# Partition value for entries that match no known kind.
OTHER_KIND = "other"


@dataclass(frozen=True)
class Service:
    """Log strings that depend on the service's deployment name."""

    name: str = "Portal"

    @property
    def refusal_template(self) -> str:
        return f"User is not authorized to use {self.name}. Error:{{Error}}"

    @property
    def refusal_phrase(self) -> str:
        return f"is not a {self.name} user"

    @property
    def query_urn(self) -> str:
        return f"urn:{self.name.lower()}:query:"


# The exact message template that the service writes for each kind.
TEMPLATES = {
    Kind.COUNT_START: "FullCount starting. DTO:{@DTO}",
    Kind.COUNT_SQL: "CTE SqlStatement:{Sql}",
    Kind.COUNT_COMPLETE: "FullCount cohort retrieved. Cohort:{@Cohort}",
    Kind.COUNT_FAILED: "Failed to execute query. Error:{Error}",
    Kind.DATASET_START: "Dataset starting. QueryRef:{QueryRef} DatasetRef:{DatasetRef}",
    Kind.DATASET_COMPILED: "Compiled dataset execution context. Context:{@Context}",
    Kind.DATASET_COMPLETE: "Dataset complete. Patients:{Patients} Records:{Records}",
    Kind.DATASET_FAILED: (
        "Failed to fetch dataset. QueryID:{QueryID} DatasetID:{DatasetID} Error:{Error}"
    ),
    Kind.DEMOGRAPHICS_START: "Demographics starting. QueryRef:{QueryRef}",
    Kind.DEMOGRAPHICS_COMPILED: "Compiled demographic execution context. Context:{@Context}",
    Kind.DEMOGRAPHICS_COMPLETE: "Demographics complete. Exported:{Exported} Total:{Total}",
    Kind.SAVE_START: "Saving query. Id:{Id} Ast:{Ast}",
    Kind.SAVE_PAYLOAD: "Saving query. Query:{Query} Payload:{@Payload}",
    Kind.SAVE_FAILED: "Failed to save query. Query:{@Query} Code:{Code} Error:{Error}",
    Kind.QUERY_DELETE: "Deleting query. Query:{Query} Force:{Force}",
    Kind.HINTS_SEARCH: "Searching hints by terms. Terms:{Terms}",
    Kind.HINTS_FOUND: "Found hints. Hints:{Hints}",
    Kind.CONCEPT_CHILDREN: "Getting child concepts. Parent:{Parent}",
    Kind.LOGIN: "Created Access Token. Attestation:{@Attestation} Token:{Token}",
    Kind.UNAUTHORIZED: Service().refusal_template,
    Kind.REDCAP_EXPORT: "Creating REDCap Project. Project:{Project}",
}

KIND_BY_TEMPLATE = {template: kind for kind, template in TEMPLATES.items()}

# Frequent housekeeping messages that are filtered out during ingestion by default.
IGNORED_TEMPLATES = (
    "Refreshed TokenBlacklistCache",
    "Refreshed InvalidatedTokenCache",
    "Refreshed ServerState",
)

# Sentinel value that the service logs for an unset date.
UNSET_DATE = "0001-01-01T00:00:00"

# Message kinds that start a user request.
ACTION_KINDS = (
    Kind.LOGIN,
    Kind.HINTS_SEARCH,
    Kind.CONCEPT_CHILDREN,
    Kind.COUNT_START,
    Kind.DEMOGRAPHICS_START,
    Kind.DATASET_START,
    Kind.REDCAP_EXPORT,
    Kind.SAVE_START,
    Kind.QUERY_DELETE,
)

FAILURE_KINDS = (Kind.COUNT_FAILED, Kind.DATASET_FAILED, Kind.SAVE_FAILED)


@dataclass(frozen=True)
class RequestFamily:
    """A request type, defined by its start, detail, completion and failure message kinds."""

    name: str
    start: Kind
    detail: Kind
    completion: Kind | None
    failure: Kind

    @property
    def roles(self) -> dict[str, Kind]:
        """The family's message kinds, keyed by their role in a request."""
        return {role: getattr(self, role) for role in ROLES if getattr(self, role)}


ROLES = ("start", "detail", "completion", "failure")
END_ROLES = ("completion", "failure")

COUNT = RequestFamily(
    "count", Kind.COUNT_START, Kind.COUNT_SQL, Kind.COUNT_COMPLETE, Kind.COUNT_FAILED
)
DATASET = RequestFamily(
    "dataset",
    Kind.DATASET_START,
    Kind.DATASET_COMPILED,
    Kind.DATASET_COMPLETE,
    Kind.DATASET_FAILED,
)
DEMOGRAPHICS = RequestFamily(
    "demographics",
    Kind.DEMOGRAPHICS_START,
    Kind.DEMOGRAPHICS_COMPILED,
    Kind.DEMOGRAPHICS_COMPLETE,
    Kind.DATASET_FAILED,
)
SAVE = RequestFamily("save", Kind.SAVE_START, Kind.SAVE_PAYLOAD, None, Kind.SAVE_FAILED)

# The families that run SQL on the warehouse.
QUERY_FAMILIES = (COUNT, DATASET, DEMOGRAPHICS)
FAMILIES = (*QUERY_FAMILIES, SAVE)
