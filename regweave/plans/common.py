"""Values shared by the source jobs and the registry."""

from __future__ import annotations

# Registry identifiers: prefix and minimum digits of system patient IDs.
PATIENT_ID_PREFIX = "REG_P"
PATIENT_ID_WIDTH = 6

# Prefix of every source job's data version; the run date follows as yyyyMMdd.
VERSION_PREFIX = "reg_v"

# Shared diagnosis vocabulary of the single-diagnosis sources.
DX_VOCAB = "ICD-O-3.1 (customized)"

# Source project names as the registry's codebook spells them.
CORE_PROJECT = "Core Children's Registry"
OSTEOSARCOMA_PROJECT = "Osteosarcoma Source"
RHABDOMYOSARCOMA_PROJECT = "Rhabdomyosarcoma Source"
XENOGRAFT_PROJECT = "Xenograft Source"
GERM_CELL_PROJECT = "Germ Cell Tumor Source"
SOLID_TUMOR_PROJECT = "Solid Tumor Source"

# The registry's dictionary table.
REGISTRY_TABLE = "reg_patient"
