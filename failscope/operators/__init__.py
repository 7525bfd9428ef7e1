"""Composable ``DataFrame -> DataFrame`` operators over entity panels."""
