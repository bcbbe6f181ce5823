"""Inputs and storage: input tables, landed feed responses and the layered warehouse."""
