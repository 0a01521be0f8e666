"""DataFrame-to-DataFrame operators over timetable tables of many feeds."""
