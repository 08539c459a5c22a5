WITH RECURSIVE {{schedule_cte}}
{{records}}
