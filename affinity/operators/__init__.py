"""Table-level operators: conversion, interactions, recommender, rate models, keyword lines."""
