"""Banner advertising domain: feed definitions, vault model and derived fact views."""
