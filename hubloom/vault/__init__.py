"""A Data Vault implementation driven by a declarative model of hubs, links and satellites."""

from hubloom.vault.model import (
    Attribute,
    ComputedSatellite,
    Constant,
    Hub,
    Link,
    ModelError,
    Satellite,
    VaultModel,
    Versioning,
)
from hubloom.vault.run import Run, RunOrderError
from hubloom.vault.stored import Vault
from hubloom.vault.virtual import VirtualVault

__all__ = [
    "Attribute",
    "ComputedSatellite",
    "Constant",
    "Hub",
    "Link",
    "ModelError",
    "Run",
    "RunOrderError",
    "Satellite",
    "Vault",
    "VaultModel",
    "Versioning",
    "VirtualVault",
]
