"""Source jobs (core, osteosarcoma, rhabdomyosarcoma, germ-cell, xenograft, solid-tumour) and the registry."""
