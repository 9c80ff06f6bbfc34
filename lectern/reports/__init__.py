"""Drill-down reports for the marts: conversion, cohorts, revenue, courses and sign-up trends."""
